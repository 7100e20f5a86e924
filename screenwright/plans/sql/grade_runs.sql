-- Runs of consecutive snapshots graded A or B per stock and model.
WITH s AS (
  SELECT ticker, model_version, snapshot_date, grade,
         row_number() OVER (PARTITION BY ticker, model_version ORDER BY snapshot_date)
         - row_number() OVER (PARTITION BY ticker, model_version, grade IN ('A', 'B') ORDER BY snapshot_date) AS run_id
  FROM mart_leaderboard)
SELECT ticker, model_version, min(snapshot_date) AS run_start, max(snapshot_date) AS run_end,
       count(*) AS snapshots, CASE WHEN bool_or(grade = 'A') THEN 'A' ELSE 'B' END AS best_grade
FROM s WHERE grade IN ('A', 'B') GROUP BY ticker, model_version, run_id
