-- One row per ex-dividend event of each dividends fetch.
SELECT ticker, snapshot_date, ingested_at,
       CAST(TRY_CAST(j.index[i] AS TIMESTAMPTZ) AS DATE) AS ex_date,
       TRY_CAST(j.data[i] AS DOUBLE) AS dividend
FROM (SELECT ticker, snapshot_date, ingested_at,
             json_transform(payload, '{"index":["VARCHAR"],"data":["VARCHAR"]}') AS j
      FROM raw_dividends WHERE payload IS NOT NULL) d,
     generate_series(1, coalesce(len(j.data), 0)) g(i)
