-- Violation totals of the Silver checks, and whether all of them are zero.
WITH totals AS (
  SELECT 'check_not_null' AS check_name, (SELECT coalesce(sum(violations), 0) FROM check_not_null) AS violations
  UNION ALL SELECT 'check_unique', (SELECT coalesce(sum(occurrences), 0) FROM check_unique
                                    WHERE table_name IN ('fct_price_daily', 'fct_financials_snapshot', 'fct_dividend_history', 'dim_company'))
  UNION ALL SELECT 'check_accepted_values', (SELECT coalesce(sum(violations), 0) FROM check_accepted_values
                                             WHERE table_name IN ('dim_company', 'stg_financials'))
  UNION ALL SELECT 'check_relationship', (SELECT coalesce(sum(violations), 0) FROM check_relationship
                                          WHERE table_name IN ('fct_price_daily', 'fct_financials_snapshot'))
  UNION ALL SELECT 'check_no_lookahead', (SELECT count(*) FROM check_no_lookahead)
  UNION ALL SELECT 'check_reconstruction_labelled', (SELECT count(*) FROM check_reconstruction_labelled)
  UNION ALL SELECT 'check_not_future', (SELECT coalesce(sum(violations), 0) FROM check_not_future))
SELECT check_name, CAST(violations AS BIGINT) AS violations, bool_and(violations = 0) OVER () AS all_passed
FROM totals
