-- Eight valuation metrics per ticker and live snapshot date.
WITH live AS (SELECT * FROM fct_financials_snapshot WHERE NOT is_reconstructed),
priced AS (
  SELECT l.*, p.close FROM live l
  ASOF LEFT JOIN (SELECT ticker, price_date, close FROM fct_price_daily) p
    ON p.ticker = l.ticker AND l.snapshot_date >= p.price_date),
quote AS (
  SELECT * FROM (
    SELECT ticker, snapshot_date, currency, financial_currency, trailing_pe,
           row_number() OVER (PARTITION BY ticker, snapshot_date ORDER BY ingested_at DESC) AS rn
    FROM stg_quote) WHERE rn = 1),
div_years AS (
  SELECT ticker, fiscal_year, dividend_per_share,
         lag(dividend_per_share) OVER (PARTITION BY ticker ORDER BY fiscal_year) AS prev_dps,
         row_number() OVER (PARTITION BY ticker ORDER BY fiscal_year) AS pos,
         row_number() OVER (PARTITION BY ticker ORDER BY fiscal_year DESC) AS pos_desc
  FROM fct_dividend_history WHERE fiscal_year < 2026),
div AS (
  SELECT ticker,
         max(dividend_per_share) FILTER (WHERE pos_desc = 1) AS annual_dividend,
         -- rises ending at the newest year: rows after the last non-rise (the first row never rises)
         coalesce(min(pos_desc) FILTER (WHERE pos = 1 OR (prev_dps IS NOT NULL AND dividend_per_share IS NOT NULL
                                                          AND dividend_per_share <= prev_dps)) - 1, 0) AS div_growth_years
  FROM div_years GROUP BY ticker),
eps AS (
  SELECT ticker, income_period_end,
         max(CASE WHEN shares_outstanding <> 0 THEN net_income / shares_outstanding END) AS eps
  FROM fct_financials_snapshot WHERE income_period_end IS NOT NULL GROUP BY ticker, income_period_end),
growth AS (
  SELECT ticker, CASE WHEN prev <> 0 THEN (eps - prev) / abs(prev) * 100 END AS g FROM (
    SELECT ticker, eps, lag(eps) OVER (PARTITION BY ticker ORDER BY income_period_end) AS prev,
           row_number() OVER (PARTITION BY ticker ORDER BY income_period_end DESC) AS rn
    FROM eps) WHERE rn = 1),
base AS (
  SELECT p.ticker, p.snapshot_date, p.close, q.trailing_pe, d.annual_dividend, d.div_growth_years, gr.g,
         p.close * p.shares_outstanding AS cap, p.net_income, p.stockholders_equity,
         p.free_cash_flow, p.total_liabilities,
         q.currency IS NOT NULL AND q.financial_currency IS NOT NULL
           AND q.currency <> q.financial_currency AS mismatch
  FROM priced p
  LEFT JOIN quote q ON q.ticker = p.ticker AND q.snapshot_date = p.snapshot_date
  LEFT JOIN div d ON d.ticker = p.ticker
  LEFT JOIN growth gr ON gr.ticker = p.ticker),
ratios AS (
  SELECT ticker, snapshot_date, close,
         CASE WHEN mismatch THEN trailing_pe WHEN net_income <> 0 THEN cap / net_income END AS per,
         CASE WHEN mismatch THEN NULL WHEN stockholders_equity <> 0 THEN cap / stockholders_equity END AS pbr,
         CASE WHEN stockholders_equity <> 0 THEN net_income / stockholders_equity * 100 END AS roe,
         CASE WHEN mismatch THEN NULL WHEN cap <> 0 THEN free_cash_flow / cap * 100 END AS fcf_yield,
         CASE WHEN stockholders_equity <> 0 THEN total_liabilities / stockholders_equity * 100 END AS debt_ratio,
         CASE WHEN close <> 0 THEN annual_dividend / close * 100 END AS dividend_yield,
         g, coalesce(div_growth_years, 0) AS div_growth_years
  FROM base)
SELECT ticker, snapshot_date, close, per, pbr, roe, fcf_yield, debt_ratio, dividend_yield,
       CASE WHEN per > 0 AND g > 0 THEN per / g END AS peg, CAST(div_growth_years AS BIGINT) AS div_growth_years
FROM ratios
