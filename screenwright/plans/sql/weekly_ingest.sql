-- Rows and failed fetches per endpoint loaded for the newest run date not after today.
WITH d AS (SELECT max(snapshot_date) AS run FROM raw_quote WHERE snapshot_date <= DATE '2027-01-08'),
f AS (
  SELECT 'quote' AS endpoint, snapshot_date, payload FROM raw_quote
  UNION ALL SELECT 'price_history', snapshot_date, payload FROM raw_price_history
  UNION ALL SELECT 'financials', snapshot_date, payload FROM raw_financials
  UNION ALL SELECT 'dividends', snapshot_date, payload FROM raw_dividends)
SELECT e.endpoint, d.run AS snapshot_date,
       count(f.snapshot_date) AS row_count, count(f.snapshot_date) FILTER (WHERE f.payload IS NULL) AS failed_fetches
FROM (VALUES ('quote'), ('price_history'), ('financials'), ('dividends')) e(endpoint) CROSS JOIN d
LEFT JOIN f ON f.endpoint = e.endpoint AND f.snapshot_date = d.run
GROUP BY e.endpoint, d.run
