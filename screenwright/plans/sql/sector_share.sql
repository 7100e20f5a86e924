WITH base AS (
  SELECT d.sector FROM fct_metrics m JOIN (SELECT * FROM dim_company WHERE is_current) d ON d.ticker = m.ticker
  WHERE m.snapshot_date = (SELECT max(snapshot_date) FROM fct_metrics))
SELECT sector, count(*) AS stocks, round(count(*) * 100.0 / (SELECT count(*) FROM base), 1) AS pct
FROM base GROUP BY sector
