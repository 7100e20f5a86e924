SELECT period_end, net_income, prev_net_income, net_income - prev_net_income AS change,
       CASE WHEN net_income > prev_net_income THEN 'increase' WHEN net_income < prev_net_income THEN 'decrease'
            ELSE 'no change' END AS direction
FROM (SELECT period_end, net_income, lag(net_income) OVER (ORDER BY period_end, net_income) AS prev_net_income
      FROM (SELECT DISTINCT period_end, net_income FROM annual_filings
            WHERE ticker = 'QXZ' AND net_income IS NOT NULL))
