-- One row per daily bar of each price fetch, values by position.
SELECT ticker, snapshot_date, ingested_at,
       CAST(TRY_CAST(j.index[i] AS TIMESTAMPTZ) AS DATE) AS price_date,
       TRY_CAST(j.data[i][1] AS DOUBLE) AS open,
       TRY_CAST(j.data[i][2] AS DOUBLE) AS high,
       TRY_CAST(j.data[i][3] AS DOUBLE) AS low,
       TRY_CAST(j.data[i][4] AS DOUBLE) AS close,
       TRY_CAST(j.data[i][5] AS DOUBLE) AS adj_close,
       CASE WHEN isfinite(TRY_CAST(j.data[i][6] AS DOUBLE))
             AND TRY_CAST(j.data[i][6] AS DOUBLE) = floor(TRY_CAST(j.data[i][6] AS DOUBLE))
            THEN CAST(TRY_CAST(j.data[i][6] AS DOUBLE) AS BIGINT) END AS volume
FROM (SELECT ticker, snapshot_date, ingested_at,
             json_transform(payload, '{"index":["VARCHAR"],"data":[["VARCHAR"]]}') AS j
      FROM raw_price_history WHERE payload IS NOT NULL) p,
     generate_series(1, coalesce(len(j.data), 0)) g(i)
