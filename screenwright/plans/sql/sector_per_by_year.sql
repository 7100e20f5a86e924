SELECT d.sector, CAST(year(v.price_date) AS BIGINT) AS year,
       list_sort(list(v.per))[CAST(ceil(count(*) / 2) AS BIGINT)] AS median_per, count(*) AS days
FROM fct_valuation_daily v JOIN (SELECT * FROM dim_company WHERE is_current) d ON d.ticker = v.ticker
WHERE v.per IS NOT NULL GROUP BY d.sector, year(v.price_date)
