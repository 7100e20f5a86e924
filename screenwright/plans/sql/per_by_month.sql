SELECT CAST(date_trunc('month', price_date) AS DATE) AS month, round(avg(per), 2) AS avg_per
FROM fct_valuation_daily WHERE ticker = 'QXZ' AND per IS NOT NULL GROUP BY 1
