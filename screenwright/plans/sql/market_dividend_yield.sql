SELECT d.market, count(*) AS stocks, round(avg(m.dividend_yield), 2) AS avg_dividend_yield
FROM fct_metrics m JOIN (SELECT * FROM dim_company WHERE is_current) d ON d.ticker = m.ticker
WHERE m.snapshot_date = (SELECT max(snapshot_date) FROM fct_metrics)
GROUP BY d.market
