SELECT CAST(year(price_date) AS BIGINT) AS year, round(avg(per), 2) AS avg_per, count(*) AS days,
       bool_or(is_reconstructed) AS any_reconstructed
FROM fct_valuation_daily WHERE ticker = 'QXZ' AND per IS NOT NULL GROUP BY year(price_date)
