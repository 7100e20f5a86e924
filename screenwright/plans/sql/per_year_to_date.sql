SELECT price_date, per,
       round(avg(per) OVER (PARTITION BY year(price_date) ORDER BY price_date
                            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS per_ytd
FROM fct_valuation_daily WHERE ticker = 'QXZ' AND per IS NOT NULL
