WITH base AS (
  SELECT grade FROM mart_leaderboard
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM fct_metrics) AND model_version = 'v2')
SELECT grade, count(*) AS stocks, round(count(*) * 100.0 / (SELECT count(*) FROM base), 1) AS pct
FROM base GROUP BY grade
