SELECT price_date, per,
       round(avg(per) OVER (ORDER BY price_date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW), 2) AS per_ma90
FROM fct_valuation_daily WHERE ticker = 'QXZ' AND per IS NOT NULL
