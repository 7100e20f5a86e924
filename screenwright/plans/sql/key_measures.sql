WITH base AS (SELECT * FROM fct_metrics WHERE snapshot_date = (SELECT max(snapshot_date) FROM fct_metrics))
SELECT 'total_stocks' AS metric, CAST(count(*) AS DOUBLE) AS value FROM base
UNION ALL
SELECT 'median_per', list_sort(list(per) FILTER (WHERE per IS NOT NULL))[CAST(ceil(count(per) / 2) AS BIGINT)] FROM base
UNION ALL SELECT 'avg_roe', round(avg(roe), 2) FROM base
UNION ALL SELECT 'pct_dividend_payers', round(count(dividend_yield) * 100.0 / count(*), 1) FROM base
