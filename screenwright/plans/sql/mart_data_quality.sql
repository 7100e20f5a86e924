-- NULL counts and rates per snapshot and metric.
WITH long AS (
  SELECT snapshot_date, 'per' AS metric, per IS NULL AS missing FROM fct_metrics
  UNION ALL SELECT snapshot_date, 'pbr', pbr IS NULL FROM fct_metrics
  UNION ALL SELECT snapshot_date, 'roe', roe IS NULL FROM fct_metrics
  UNION ALL SELECT snapshot_date, 'fcf_yield', fcf_yield IS NULL FROM fct_metrics
  UNION ALL SELECT snapshot_date, 'debt_ratio', debt_ratio IS NULL FROM fct_metrics
  UNION ALL SELECT snapshot_date, 'dividend_yield', dividend_yield IS NULL FROM fct_metrics
  UNION ALL SELECT snapshot_date, 'peg', peg IS NULL FROM fct_metrics
  UNION ALL SELECT snapshot_date, 'div_growth_years', div_growth_years IS NULL FROM fct_metrics)
SELECT snapshot_date, metric, count(*) AS ticker_count, count(*) FILTER (WHERE missing) AS null_count,
       round(count(*) FILTER (WHERE missing) / count(*), 3) AS null_rate
FROM long GROUP BY snapshot_date, metric
