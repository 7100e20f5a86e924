SELECT ticker, latest_per, avg_per,
       CASE WHEN latest_per > avg_per THEN 'above own avg' WHEN latest_per < avg_per THEN 'below own avg'
            ELSE 'at avg' END AS position
FROM (SELECT ticker, arg_max(per, price_date) AS latest_per, round(avg(per), 2) AS avg_per
      FROM fct_valuation_daily WHERE per IS NOT NULL GROUP BY ticker)
ORDER BY ticker LIMIT 50
