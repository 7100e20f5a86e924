-- Daily PER, PBR and FCF yield from the newest fundamentals grid row on or before each price date.
WITH v AS (
  SELECT p.ticker, p.price_date, p.close, p.currency, f.snapshot_date AS fundamentals_snapshot_date,
         f.is_reconstructed, p.close * f.shares_outstanding AS cap, f.net_income,
         f.stockholders_equity, f.free_cash_flow
  FROM fct_price_daily p
  ASOF JOIN fct_financials_snapshot f ON f.ticker = p.ticker AND p.price_date >= f.snapshot_date),
g AS (
  SELECT v.*, d.currency IS NOT NULL AND d.financial_currency IS NOT NULL
              AND d.currency <> d.financial_currency AS mismatch
  FROM v LEFT JOIN (SELECT * FROM dim_company WHERE is_current) d ON d.ticker = v.ticker)
SELECT ticker, price_date, close, currency, fundamentals_snapshot_date, is_reconstructed,
       CASE WHEN NOT mismatch AND net_income <> 0 THEN cap / net_income END AS per,
       CASE WHEN NOT mismatch AND stockholders_equity <> 0 THEN cap / stockholders_equity END AS pbr,
       CASE WHEN NOT mismatch AND cap <> 0 THEN free_cash_flow / cap * 100 END AS fcf_yield
FROM g
