-- Score change of each stock and model from its previous snapshot.
SELECT ticker, snapshot_date, model_version, name, normalized_score, grade, prev_score,
       round(normalized_score - prev_score, 1) AS score_delta,
       CASE WHEN prev_score IS NULL THEN 'new' WHEN normalized_score > prev_score THEN 'rising'
            WHEN normalized_score < prev_score THEN 'falling' ELSE 'consistent' END AS trend
FROM (SELECT *, lag(normalized_score) OVER (PARTITION BY ticker, model_version ORDER BY snapshot_date) AS prev_score
      FROM mart_leaderboard)
