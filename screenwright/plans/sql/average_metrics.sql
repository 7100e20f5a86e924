SELECT round(avg(per), 2) AS avg_per, round(avg(pbr), 2) AS avg_pbr, round(avg(roe), 2) AS avg_roe,
       round(avg(dividend_yield), 2) AS avg_dividend_yield
FROM fct_metrics WHERE snapshot_date = (SELECT max(snapshot_date) FROM fct_metrics)
