SELECT snapshot_date, count(*) AS tickers FROM fct_metrics GROUP BY snapshot_date
