SELECT s.ticker, s.snapshot_date, s.model_version, s.metric FROM fct_metric_scores s
JOIN fct_financials_snapshot f ON f.ticker = s.ticker AND f.snapshot_date = s.snapshot_date
WHERE f.is_reconstructed
