-- Analyst moat points per stock, snapshot and model with a qualitative moat metric.
SELECT m.ticker, m.snapshot_date, s.model_version, s.metric,
       CAST(least(coalesce(q.moat_points, 0), s.max_points) AS BIGINT) AS points
FROM fct_metrics m
CROSS JOIN (SELECT model_version, metric, max_points FROM scoring_models
            WHERE metric = 'moat' AND is_qualitative) s
LEFT JOIN qualitative_moat q ON q.ticker = m.ticker
