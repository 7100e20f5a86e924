-- One row per cell of the three statement matrices of each financials fetch.
WITH parsed AS (
  SELECT ticker, snapshot_date, ingested_at,
         json_transform(payload, '{"income_stmt":{"columns":["VARCHAR"],"index":["VARCHAR"],"data":[["VARCHAR"]]},
                                   "balance_sheet":{"columns":["VARCHAR"],"index":["VARCHAR"],"data":[["VARCHAR"]]},
                                   "cashflow":{"columns":["VARCHAR"],"index":["VARCHAR"],"data":[["VARCHAR"]]}}') AS j
  FROM raw_financials WHERE payload IS NOT NULL),
frames AS (
  SELECT ticker, snapshot_date, ingested_at, 'income_stmt' AS statement, j.income_stmt AS f FROM parsed
  UNION ALL SELECT ticker, snapshot_date, ingested_at, 'balance_sheet', j.balance_sheet FROM parsed
  UNION ALL SELECT ticker, snapshot_date, ingested_at, 'cashflow', j.cashflow FROM parsed),
frame_rows AS (
  SELECT ticker, snapshot_date, ingested_at, statement, f.columns AS cols, f.index[i] AS line_item,
         f.data[i] AS cells
  FROM frames, generate_series(1, coalesce(len(f.data), 0)) g(i))
SELECT ticker, snapshot_date, ingested_at, statement, line_item,
       CAST(TRY_CAST(cols[k] AS TIMESTAMP) AS DATE) AS period_end,
       TRY_CAST(cells[k] AS DOUBLE) AS value
FROM frame_rows, generate_series(1, coalesce(len(cells), 0)) h(k)
