-- Metrics in long form, NULL values left out.
SELECT ticker, snapshot_date, metric, value FROM (
  SELECT ticker, snapshot_date, 'per' AS metric, per AS value FROM fct_metrics
  UNION ALL SELECT ticker, snapshot_date, 'pbr', pbr FROM fct_metrics
  UNION ALL SELECT ticker, snapshot_date, 'roe', roe FROM fct_metrics
  UNION ALL SELECT ticker, snapshot_date, 'fcf_yield', fcf_yield FROM fct_metrics
  UNION ALL SELECT ticker, snapshot_date, 'debt_ratio', debt_ratio FROM fct_metrics
  UNION ALL SELECT ticker, snapshot_date, 'dividend_yield', dividend_yield FROM fct_metrics
  UNION ALL SELECT ticker, snapshot_date, 'peg', peg FROM fct_metrics
  UNION ALL SELECT ticker, snapshot_date, 'div_growth_years', CAST(div_growth_years AS DOUBLE) FROM fct_metrics)
WHERE value IS NOT NULL
