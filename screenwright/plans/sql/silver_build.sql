-- Row counts of the written Silver tables and the Silver gate.
SELECT t.table_name, CAST(t.row_count AS BIGINT) AS row_count, (SELECT bool_and(all_passed) FROM silver_gate) AS passed
FROM (
  SELECT 'stg_quote' AS table_name, (SELECT count(*) FROM stg_quote) AS row_count
  UNION ALL SELECT 'stg_prices', (SELECT count(*) FROM stg_prices)
  UNION ALL SELECT 'stg_financials', (SELECT count(*) FROM stg_financials)
  UNION ALL SELECT 'stg_dividends', (SELECT count(*) FROM stg_dividends)
  UNION ALL SELECT 'dim_company', (SELECT count(*) FROM dim_company)
  UNION ALL SELECT 'fct_price_daily', (SELECT count(*) FROM fct_price_daily)
  UNION ALL SELECT 'fct_financials_snapshot', (SELECT count(*) FROM fct_financials_snapshot)
  UNION ALL SELECT 'fct_dividend_history', (SELECT count(*) FROM fct_dividend_history)) t
