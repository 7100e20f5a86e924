-- Fetch coverage per endpoint and snapshot date.
WITH f AS (
  SELECT 'quote' AS endpoint, snapshot_date, ticker, payload FROM raw_quote
  UNION ALL SELECT 'price_history', snapshot_date, ticker, payload FROM raw_price_history
  UNION ALL SELECT 'financials', snapshot_date, ticker, payload FROM raw_financials
  UNION ALL SELECT 'dividends', snapshot_date, ticker, payload FROM raw_dividends)
SELECT endpoint, snapshot_date, count(DISTINCT ticker) AS tickers_requested,
       count(DISTINCT ticker) FILTER (WHERE payload IS NOT NULL) AS tickers_with_payload,
       round(count(DISTINCT ticker) FILTER (WHERE payload IS NOT NULL) * 100.0 / count(DISTINCT ticker), 1) AS coverage
FROM f GROUP BY endpoint, snapshot_date
