-- Violation counts of every check in a fresh build; Gold checks report nothing when Silver failed.
WITH gold AS (
  SELECT 'check_unique' AS check_name, (SELECT coalesce(sum(occurrences), 0) FROM check_unique
                                        WHERE table_name IN ('fct_metrics', 'mart_leaderboard')) AS violations
  UNION ALL SELECT 'check_accepted_values', (SELECT coalesce(sum(violations), 0) FROM check_accepted_values
                                             WHERE table_name = 'mart_leaderboard')
  UNION ALL SELECT 'check_relationship', (SELECT coalesce(sum(violations), 0) FROM check_relationship
                                          WHERE table_name IN ('fct_metrics', 'mart_leaderboard'))
  UNION ALL SELECT 'check_scores_live_only', (SELECT count(*) FROM check_scores_live_only)),
ok AS (SELECT bool_and(all_passed) AS passed FROM silver_gate)
SELECT check_name, 'silver' AS layer, violations, violations = 0 AS passed FROM silver_gate
UNION ALL
SELECT g.check_name, 'gold', CASE WHEN ok.passed THEN CAST(g.violations AS BIGINT) END,
       coalesce(ok.passed AND g.violations = 0, false)
FROM gold g, ok
