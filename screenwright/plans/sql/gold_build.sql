-- Row counts of the written Gold tables and the Gold gate; nothing is written when Silver failed.
WITH ok AS (SELECT bool_and(all_passed) AS passed FROM silver_gate),
gold_ok AS (SELECT bool_and(passed) AS passed FROM quality_gate WHERE layer = 'gold')
SELECT t.table_name, CAST(t.row_count AS BIGINT) AS row_count, gold_ok.passed AS passed
FROM (
  SELECT 'fct_metrics' AS table_name, (SELECT count(*) FROM fct_metrics) AS row_count
  UNION ALL SELECT 'fct_valuation_daily', (SELECT count(*) FROM fct_valuation_daily)
  UNION ALL SELECT 'int_metrics_unpivot', (SELECT count(*) FROM int_metrics_unpivot)
  UNION ALL SELECT 'fct_metric_scores', (SELECT count(*) FROM fct_metric_scores)
  UNION ALL SELECT 'mart_leaderboard', (SELECT count(*) FROM mart_leaderboard)
  UNION ALL SELECT 'mart_model_comparison', (SELECT count(*) FROM mart_model_comparison)
  UNION ALL SELECT 'mart_score_history', (SELECT count(*) FROM mart_score_history)
  UNION ALL SELECT 'mart_sector_valuation', (SELECT count(*) FROM mart_sector_valuation)
  UNION ALL SELECT 'mart_price_history', (SELECT count(*) FROM mart_price_history)
  UNION ALL SELECT 'mart_data_quality', (SELECT count(*) FROM mart_data_quality)) t, ok, gold_ok
WHERE ok.passed
