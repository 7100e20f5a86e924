-- Values outside the allowed lists.
SELECT * FROM (
  SELECT 'dim_company' AS table_name, 'market' AS column_name, market AS value, count(*) AS violations
  FROM dim_company WHERE market NOT IN ('NASDAQ', 'NYSE', 'KOSPI', 'KOSDAQ') GROUP BY market
  UNION ALL SELECT 'stg_financials', 'statement', statement, count(*) FROM stg_financials
  WHERE statement NOT IN ('income_stmt', 'balance_sheet', 'cashflow') GROUP BY statement
  UNION ALL SELECT 'mart_leaderboard', 'grade', grade, count(*) FROM mart_leaderboard
  WHERE grade NOT IN ('A', 'B', 'C', 'D') GROUP BY grade)
