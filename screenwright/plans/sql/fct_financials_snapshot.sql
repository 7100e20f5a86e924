-- Point-in-time fundamentals on live fetch dates and reconstructed pre-launch Fridays.
WITH grid AS (
  SELECT DISTINCT ticker, snapshot_date FROM stg_financials WHERE snapshot_date >= DATE '2026-07-14'
  UNION ALL SELECT ticker, snapshot_date FROM weekly_grid)
SELECT g.ticker, g.snapshot_date, g.snapshot_date < DATE '2026-07-14' AS is_reconstructed,
       a.net_income, a.total_revenue, a.shares_outstanding, a.stockholders_equity, a.total_debt,
       a.total_assets, a.total_liabilities, a.free_cash_flow,
       a.period_end AS income_period_end, a.period_end AS balance_period_end,
       CAST(a.filing_date AS DATE) AS fundamentals_asof_date, 'annual' AS fundamentals_granularity
FROM grid g ASOF LEFT JOIN annual_filings a
  ON a.ticker = g.ticker AND g.snapshot_date >= a.filing_date
