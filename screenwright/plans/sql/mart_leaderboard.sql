-- Total and 0-100 score, grade and rank of every stock per snapshot and model.
WITH spine AS (
  SELECT DISTINCT m.ticker, m.snapshot_date, x.model_version, x.model_max
  FROM fct_metrics m
  CROSS JOIN (SELECT model_version, sum(max_points) AS model_max FROM scoring_models GROUP BY model_version) x),
totals AS (
  SELECT ticker, snapshot_date, model_version, sum(points) AS total
  FROM fct_metric_scores GROUP BY ALL),
scored AS (
  SELECT s.ticker, s.snapshot_date, s.model_version, CAST(coalesce(t.total, 0) AS BIGINT) AS total_score,
         round(CAST(coalesce(t.total, 0) AS DOUBLE) / s.model_max * 100, 1) AS normalized_score
  FROM spine s LEFT JOIN totals t USING (ticker, snapshot_date, model_version))
SELECT s.ticker, s.snapshot_date, s.model_version, d.name, d.sector, d.market, s.total_score,
       s.normalized_score,
       CASE WHEN normalized_score > 80 THEN 'A' WHEN normalized_score >= 70 THEN 'B'
            WHEN normalized_score >= 50 THEN 'C' ELSE 'D' END AS grade,
       CAST(rank() OVER (PARTITION BY s.snapshot_date, s.model_version ORDER BY s.normalized_score DESC) AS BIGINT) AS rank
FROM scored s LEFT JOIN (SELECT * FROM dim_company WHERE is_current) d ON d.ticker = s.ticker
