SELECT CAST(year(max(price_date)) - year(min(price_date)) AS BIGINT) AS years FROM fct_price_daily
