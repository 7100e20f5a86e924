-- NULLs in required Silver columns.
SELECT * FROM (
  SELECT 'stg_quote' AS table_name, 'ticker' AS column_name, count(*) FILTER (WHERE ticker IS NULL) AS violations FROM stg_quote
  UNION ALL SELECT 'stg_quote', 'snapshot_date', count(*) FILTER (WHERE snapshot_date IS NULL) FROM stg_quote
  UNION ALL SELECT 'stg_prices', 'ticker', count(*) FILTER (WHERE ticker IS NULL) FROM stg_prices
  UNION ALL SELECT 'stg_prices', 'snapshot_date', count(*) FILTER (WHERE snapshot_date IS NULL) FROM stg_prices
  UNION ALL SELECT 'stg_prices', 'price_date', count(*) FILTER (WHERE price_date IS NULL) FROM stg_prices
  UNION ALL SELECT 'stg_financials', 'ticker', count(*) FILTER (WHERE ticker IS NULL) FROM stg_financials
  UNION ALL SELECT 'stg_financials', 'snapshot_date', count(*) FILTER (WHERE snapshot_date IS NULL) FROM stg_financials
  UNION ALL SELECT 'stg_financials', 'statement', count(*) FILTER (WHERE statement IS NULL) FROM stg_financials
  UNION ALL SELECT 'stg_financials', 'line_item', count(*) FILTER (WHERE line_item IS NULL) FROM stg_financials
  UNION ALL SELECT 'stg_financials', 'period_end', count(*) FILTER (WHERE period_end IS NULL) FROM stg_financials
  UNION ALL SELECT 'stg_dividends', 'ticker', count(*) FILTER (WHERE ticker IS NULL) FROM stg_dividends
  UNION ALL SELECT 'stg_dividends', 'snapshot_date', count(*) FILTER (WHERE snapshot_date IS NULL) FROM stg_dividends
  UNION ALL SELECT 'stg_dividends', 'ex_date', count(*) FILTER (WHERE ex_date IS NULL) FROM stg_dividends
  UNION ALL SELECT 'dim_company', 'ticker', count(*) FILTER (WHERE ticker IS NULL) FROM dim_company
  UNION ALL SELECT 'dim_company', 'valid_from', count(*) FILTER (WHERE valid_from IS NULL) FROM dim_company
  UNION ALL SELECT 'fct_price_daily', 'ticker', count(*) FILTER (WHERE ticker IS NULL) FROM fct_price_daily
  UNION ALL SELECT 'fct_price_daily', 'price_date', count(*) FILTER (WHERE price_date IS NULL) FROM fct_price_daily
  UNION ALL SELECT 'fct_price_daily', 'close', count(*) FILTER (WHERE close IS NULL) FROM fct_price_daily
  UNION ALL SELECT 'fct_financials_snapshot', 'ticker', count(*) FILTER (WHERE ticker IS NULL) FROM fct_financials_snapshot
  UNION ALL SELECT 'fct_financials_snapshot', 'snapshot_date', count(*) FILTER (WHERE snapshot_date IS NULL) FROM fct_financials_snapshot)
WHERE violations > 0
