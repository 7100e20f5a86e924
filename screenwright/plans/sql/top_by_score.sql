SELECT ticker, name, sector, normalized_score, grade, rank FROM mart_leaderboard
WHERE snapshot_date = (SELECT max(snapshot_date) FROM fct_metrics) AND model_version = 'v2'
ORDER BY rank, ticker LIMIT 10
