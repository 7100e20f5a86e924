SELECT grade, count(*) AS stocks FROM mart_leaderboard
WHERE snapshot_date = (SELECT max(snapshot_date) FROM fct_metrics) AND model_version = 'v2'
GROUP BY grade
