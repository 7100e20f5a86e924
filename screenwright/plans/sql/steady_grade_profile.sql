-- Medians of each metric over rows in runs of at least four good snapshots, and over all others.
WITH board AS (
  SELECT l.ticker, l.snapshot_date, l.model_version, bool_or(r.ticker IS NOT NULL) AS steady
  FROM mart_leaderboard l LEFT JOIN grade_runs r
    ON r.ticker = l.ticker AND r.model_version = l.model_version AND r.snapshots >= 4
   AND l.snapshot_date BETWEEN r.run_start AND r.run_end
  GROUP BY ALL),
metric_names AS (SELECT unnest(['per', 'pbr', 'roe', 'fcf_yield', 'debt_ratio', 'dividend_yield', 'peg', 'div_growth_years']) AS metric),
ranked AS (
  SELECT b.model_version, b.steady, m.metric, m.value,
         row_number() OVER (PARTITION BY b.model_version, b.steady, m.metric ORDER BY m.value) AS n,
         count(*) OVER (PARTITION BY b.model_version, b.steady, m.metric) AS total
  FROM board b JOIN int_metrics_unpivot m USING (ticker, snapshot_date))
SELECT v.model_version, x.metric,
       (SELECT count(DISTINCT ticker) FROM board b WHERE b.steady AND b.model_version = v.model_version) AS steady_stocks,
       (SELECT max(value) FROM ranked r WHERE r.steady AND r.model_version = v.model_version AND r.metric = x.metric
        AND r.n = (r.total + 1) // 2) AS steady_median,
       (SELECT max(value) FROM ranked r WHERE NOT r.steady AND r.model_version = v.model_version AND r.metric = x.metric
        AND r.n = (r.total + 1) // 2) AS other_median
FROM (SELECT DISTINCT model_version FROM mart_leaderboard) v CROSS JOIN metric_names x
