SELECT count(*) AS row_count, count(DISTINCT ticker) AS tickers FROM fct_metrics
WHERE snapshot_date = (SELECT max(snapshot_date) FROM fct_metrics)
