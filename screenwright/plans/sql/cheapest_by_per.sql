SELECT ticker, name, sector, per FROM (
  SELECT m.ticker, d.name, d.sector, round(m.per, 1) AS per, m.per AS raw_per
  FROM fct_metrics m JOIN (SELECT * FROM dim_company WHERE is_current) d ON d.ticker = m.ticker
  WHERE m.snapshot_date = (SELECT max(snapshot_date) FROM fct_metrics) AND m.per > 0
  ORDER BY raw_per, m.ticker LIMIT 10)
