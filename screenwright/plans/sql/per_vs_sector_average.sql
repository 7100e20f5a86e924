WITH base AS (
  SELECT m.ticker, d.sector, m.per FROM fct_metrics m
  JOIN (SELECT * FROM dim_company WHERE is_current) d ON d.ticker = m.ticker
  WHERE m.snapshot_date = (SELECT max(snapshot_date) FROM fct_metrics) AND m.per > 0)
SELECT ticker, sector, per, sector_avg_per,
       CASE WHEN per > sector_avg_per THEN 'above sector' ELSE 'below sector' END AS position
FROM (SELECT *, round(avg(per) OVER (PARTITION BY sector), 2) AS sector_avg_per FROM base)
