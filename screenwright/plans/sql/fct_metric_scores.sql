-- Points per stock, snapshot, model and metric.
SELECT u.ticker, u.snapshot_date, r.model_version, u.metric, r.points
FROM int_metrics_unpivot u
JOIN scoring_rules r ON r.metric = u.metric AND r.min_value <= u.value AND u.value < r.max_value
WHERE NOT (r.model_version = 'v2' AND r.metric = 'pbr')
UNION ALL SELECT ticker, snapshot_date, model_version, metric, points FROM score_pbr_by_roe
UNION ALL SELECT ticker, snapshot_date, model_version, metric, points FROM score_moat
