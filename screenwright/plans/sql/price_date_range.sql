SELECT min(price_date) AS first_date, max(price_date) AS last_date FROM fct_price_daily
