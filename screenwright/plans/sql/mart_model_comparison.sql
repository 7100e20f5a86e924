-- Models v1 and v2 side by side per stock and snapshot.
WITH wide AS (
  SELECT a.ticker, a.snapshot_date, coalesce(a.name, b.name) AS name, coalesce(a.sector, b.sector) AS sector,
         a.normalized_score AS v1_score, b.normalized_score AS v2_score, a.rank AS v1_rank, b.rank AS v2_rank,
         a.grade AS v1_grade, b.grade AS v2_grade
  FROM (SELECT * FROM mart_leaderboard WHERE model_version = 'v1') a
  FULL JOIN (SELECT * FROM mart_leaderboard WHERE model_version = 'v2') b USING (ticker, snapshot_date)),
corr AS (
  SELECT snapshot_date,
         CASE WHEN stddev_pop(v1_rank) > 0 AND stddev_pop(v2_rank) > 0
              THEN round(corr(CAST(v1_rank AS DOUBLE), CAST(v2_rank AS DOUBLE)), 3) END AS rank_corr_spearman
  FROM wide GROUP BY snapshot_date)
SELECT w.ticker, w.snapshot_date, w.name, w.sector, w.v1_score, w.v2_score, w.v1_rank, w.v2_rank,
       w.v1_grade, w.v2_grade, w.v1_rank - w.v2_rank AS rank_delta, c.rank_corr_spearman
FROM wide w LEFT JOIN corr c USING (snapshot_date)
