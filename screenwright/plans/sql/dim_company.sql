-- Company versions: the newest quote per ticker and run date, a new version on any change.
WITH per_day AS (
  SELECT * FROM (
    SELECT q.*, row_number() OVER (PARTITION BY ticker, snapshot_date ORDER BY ingested_at DESC) AS rn
    FROM stg_quote q) WHERE rn = 1),
attrs AS (
  SELECT d.ticker, d.snapshot_date, coalesce(d.long_name, d.short_name) AS name, m.market,
         d.sector, d.industry, d.currency, d.financial_currency
  FROM per_day d LEFT JOIN exchange_mapping m ON m.exchange_code = d.exchange_code),
marked AS (
  SELECT *, lag(snapshot_date) OVER w IS NULL
            OR lag(name) OVER w IS DISTINCT FROM name OR lag(market) OVER w IS DISTINCT FROM market
            OR lag(sector) OVER w IS DISTINCT FROM sector OR lag(industry) OVER w IS DISTINCT FROM industry
            OR lag(currency) OVER w IS DISTINCT FROM currency
            OR lag(financial_currency) OVER w IS DISTINCT FROM financial_currency AS changed
  FROM attrs WINDOW w AS (PARTITION BY ticker ORDER BY snapshot_date)),
versions AS (SELECT * FROM marked WHERE changed)
SELECT ticker, name, market, sector, industry, currency, financial_currency, false AS is_delisted,
       CAST(snapshot_date AS TIMESTAMP) AS valid_from,
       CAST(lead(snapshot_date) OVER (PARTITION BY ticker ORDER BY snapshot_date) AS TIMESTAMP) AS valid_to,
       lead(snapshot_date) OVER (PARTITION BY ticker ORDER BY snapshot_date) IS NULL AS is_current
FROM versions
