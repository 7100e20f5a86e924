SELECT d.sector, count(*) AS stocks, list_sort(list(m.per))[CAST(ceil(count(*) / 2) AS BIGINT)] AS median_per
FROM fct_metrics m JOIN (SELECT * FROM dim_company WHERE is_current) d ON d.ticker = m.ticker
WHERE m.snapshot_date = (SELECT max(snapshot_date) FROM fct_metrics) AND m.per IS NOT NULL
GROUP BY d.sector
