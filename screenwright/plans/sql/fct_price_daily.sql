-- One price per ticker and day: the newest fetch with a close wins.
WITH best AS (
  SELECT * FROM (
    SELECT p.*, row_number() OVER (PARTITION BY ticker, price_date
                                   ORDER BY snapshot_date DESC, ingested_at DESC, open DESC NULLS LAST,
                                            high DESC NULLS LAST, low DESC NULLS LAST, close DESC,
                                            adj_close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
    FROM stg_prices p WHERE close IS NOT NULL) WHERE rn = 1)
SELECT b.ticker, b.price_date, b.open, b.high, b.low, b.close, b.adj_close, b.volume, d.currency,
       (b.snapshot_date - b.price_date) > 7 AS is_backfilled
FROM best b LEFT JOIN (SELECT * FROM dim_company WHERE is_current) d ON d.ticker = b.ticker
