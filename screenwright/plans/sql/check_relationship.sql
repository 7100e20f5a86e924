-- Fact tickers with no company version.
WITH parent AS (SELECT DISTINCT ticker FROM dim_company),
child AS (
  SELECT 'fct_price_daily' AS table_name, ticker FROM fct_price_daily
  UNION ALL SELECT 'fct_financials_snapshot', ticker FROM fct_financials_snapshot
  UNION ALL SELECT 'fct_metrics', ticker FROM fct_metrics
  UNION ALL SELECT 'mart_leaderboard', ticker FROM mart_leaderboard)
SELECT table_name, ticker, count(*) AS violations FROM child
WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM parent) GROUP BY ALL
