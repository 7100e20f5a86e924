SELECT d.sector, round(avg(m.roe), 1) AS avg_roe
FROM fct_metrics m JOIN (SELECT * FROM dim_company WHERE is_current) d ON d.ticker = m.ticker
WHERE m.snapshot_date = (SELECT max(snapshot_date) FROM fct_metrics)
GROUP BY d.sector
