-- Daily one-year high, drawdown, volatility and whole-history PER percentile per stock.
WITH r AS (
  SELECT *, CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w - 1 END AS ret
  FROM fct_valuation_daily WINDOW w AS (PARTITION BY ticker ORDER BY price_date))
SELECT ticker, price_date, close, per, pbr, is_reconstructed,
       max(close) OVER y AS high_1yr,
       round(CASE WHEN max(close) OVER y <> 0 THEN close / max(close) OVER y - 1 END, 4) AS drawdown_from_1yr_high,
       round(coalesce((rank() OVER (PARTITION BY ticker ORDER BY per ASC NULLS FIRST) - 1)
                      / nullif(count(*) OVER (PARTITION BY ticker) - 1, 0), 0), 3) AS per_percentile_vs_history,
       round(stddev_samp(ret) OVER y * sqrt(252), 4) AS volatility_1yr
FROM r WINDOW y AS (PARTITION BY ticker ORDER BY price_date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW)
