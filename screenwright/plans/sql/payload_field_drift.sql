-- Fields of the raw payloads per endpoint and snapshot date, and whether they appeared or vanished.
WITH payloads AS (
  SELECT 'quote' AS endpoint, snapshot_date, ticker, payload FROM raw_quote
  UNION ALL SELECT 'price_history', snapshot_date, ticker, payload FROM raw_price_history
  UNION ALL SELECT 'financials', snapshot_date, ticker, payload FROM raw_financials
  UNION ALL SELECT 'dividends', snapshot_date, ticker, payload FROM raw_dividends),
given AS (SELECT * FROM payloads WHERE payload IS NOT NULL),
keyed AS (SELECT *, unnest(json_keys(payload)) AS k FROM given WHERE json_type(payload) = 'OBJECT'),
fields AS (
  SELECT endpoint, snapshot_date, ticker, k AS field FROM keyed WHERE endpoint IN ('quote', 'dividends')
  UNION ALL
  SELECT endpoint, snapshot_date, ticker, i || ' ' || json_extract_string(payload, '$.columns[' || i || ']')
  FROM (SELECT *, unnest(range(CAST(json_array_length(payload, '$.columns') AS BIGINT))) AS i
        FROM given WHERE endpoint = 'price_history')
  UNION ALL
  SELECT endpoint, snapshot_date, ticker, k || ' ' || item
  FROM (SELECT *, unnest(CAST(json_extract(payload, '$."' || k || '".index') AS VARCHAR[])) AS item
        FROM keyed WHERE endpoint = 'financials')),
dates AS (SELECT endpoint, snapshot_date, count(DISTINCT ticker) AS tickers FROM given GROUP BY ALL),
counts AS (
  SELECT d.endpoint, d.snapshot_date, f.field, d.tickers, count(DISTINCT x.ticker) AS tickers_with_field
  FROM dates d JOIN (SELECT DISTINCT endpoint, field FROM fields WHERE field IS NOT NULL) f USING (endpoint)
  LEFT JOIN fields x ON x.endpoint = d.endpoint AND x.snapshot_date = d.snapshot_date AND x.field = f.field
  GROUP BY ALL)
SELECT *, CASE WHEN lag(tickers_with_field) OVER w = 0 AND tickers_with_field > 0 THEN 'appeared'
               WHEN lag(tickers_with_field) OVER w > 0 AND tickers_with_field = 0 THEN 'vanished' ELSE 'none' END AS change
FROM counts WINDOW w AS (PARTITION BY endpoint, field ORDER BY snapshot_date)
