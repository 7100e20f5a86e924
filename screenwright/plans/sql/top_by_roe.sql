SELECT ticker, name, sector, roe FROM (
  SELECT m.ticker, d.name, d.sector, round(m.roe, 1) AS roe, m.roe AS raw_roe
  FROM fct_metrics m JOIN (SELECT * FROM dim_company WHERE is_current) d ON d.ticker = m.ticker
  WHERE m.snapshot_date = (SELECT max(snapshot_date) FROM fct_metrics) AND m.roe IS NOT NULL
  ORDER BY raw_roe DESC, m.ticker LIMIT 10)
