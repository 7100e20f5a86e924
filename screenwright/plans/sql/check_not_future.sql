-- Staged fetch rows dated after today.
SELECT table_name, ticker, snapshot_date, count(*) AS violations FROM (
  SELECT 'stg_quote' AS table_name, ticker, snapshot_date FROM stg_quote
  UNION ALL SELECT 'stg_prices', ticker, snapshot_date FROM stg_prices
  UNION ALL SELECT 'stg_financials', ticker, snapshot_date FROM stg_financials
  UNION ALL SELECT 'stg_dividends', ticker, snapshot_date FROM stg_dividends)
WHERE snapshot_date > DATE '2027-01-08' GROUP BY ALL
