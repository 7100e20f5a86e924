-- Grain keys occurring more than once.
WITH keys AS (
  SELECT 'fct_price_daily' AS table_name, ticker || '|' || strftime(price_date, '%Y-%m-%d') AS key_text FROM fct_price_daily
  UNION ALL SELECT 'fct_financials_snapshot', coalesce(ticker, '') || '|' || coalesce(strftime(snapshot_date, '%Y-%m-%d'), '') FROM fct_financials_snapshot
  UNION ALL SELECT 'fct_dividend_history', coalesce(ticker, '') || '|' || coalesce(CAST(fiscal_year AS VARCHAR), '') FROM fct_dividend_history
  UNION ALL SELECT 'dim_company', coalesce(ticker, '') FROM dim_company WHERE is_current
  UNION ALL SELECT 'dim_company', coalesce(ticker, '') || '|' || coalesce(strftime(valid_from, '%Y-%m-%dT%H:%M:%S'), '') FROM dim_company
  UNION ALL SELECT 'fct_metrics', coalesce(ticker, '') || '|' || coalesce(strftime(snapshot_date, '%Y-%m-%d'), '') FROM fct_metrics
  UNION ALL SELECT 'mart_leaderboard', coalesce(ticker, '') || '|' || coalesce(strftime(snapshot_date, '%Y-%m-%d'), '') || '|' || coalesce(model_version, '') FROM mart_leaderboard)
SELECT table_name, key_text, count(*) AS occurrences FROM keys GROUP BY ALL HAVING count(*) > 1
