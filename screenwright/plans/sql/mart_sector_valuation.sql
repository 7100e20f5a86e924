-- Latest ratios of each stock against its sector's current and three-year lower medians.
WITH cur AS (SELECT * FROM dim_company WHERE is_current),
latest AS (
  SELECT m.ticker, m.snapshot_date, d.sector, d.name, m.per, m.pbr, m.roe
  FROM fct_metrics m JOIN cur d ON d.ticker = m.ticker
  WHERE m.snapshot_date = (SELECT max(snapshot_date) FROM fct_metrics)),
now_med AS (
  SELECT sector,
         list_sort(list(per) FILTER (WHERE per IS NOT NULL))[CAST(ceil(count(per) / 2) AS BIGINT)] AS sector_per_median,
         list_sort(list(pbr) FILTER (WHERE pbr IS NOT NULL))[CAST(ceil(count(pbr) / 2) AS BIGINT)] AS sector_pbr_median,
         list_sort(list(roe) FILTER (WHERE roe IS NOT NULL))[CAST(ceil(count(roe) / 2) AS BIGINT)] AS sector_roe_median
  FROM latest WHERE sector IS NOT NULL GROUP BY sector),
recent AS (
  SELECT d.sector, v.per, v.pbr, v.is_reconstructed FROM fct_valuation_daily v JOIN cur d ON d.ticker = v.ticker
  WHERE v.price_date >= (SELECT max(price_date) - INTERVAL 3 YEAR FROM fct_valuation_daily)
    AND d.sector IS NOT NULL),
hist AS (
  SELECT sector,
         list_sort(list(per) FILTER (WHERE per IS NOT NULL))[CAST(ceil(count(per) / 2) AS BIGINT)] AS sector_per_median_3yr,
         list_sort(list(pbr) FILTER (WHERE pbr IS NOT NULL))[CAST(ceil(count(pbr) / 2) AS BIGINT)] AS sector_pbr_median_3yr,
         bool_or(is_reconstructed) AS includes_reconstructed
  FROM recent GROUP BY sector)
SELECT l.ticker, l.snapshot_date, l.sector, l.name, l.per, l.pbr, l.roe, n.sector_per_median,
       n.sector_pbr_median, n.sector_roe_median, h.sector_per_median_3yr, h.sector_pbr_median_3yr,
       h.includes_reconstructed,
       round(CASE WHEN n.sector_per_median <> 0 THEN l.per / n.sector_per_median END, 2) AS per_vs_sector,
       round(CASE WHEN h.sector_per_median_3yr <> 0 THEN l.per / h.sector_per_median_3yr END, 2) AS per_vs_sector_3yr,
       round(CASE WHEN h.sector_pbr_median_3yr <> 0 THEN l.pbr / h.sector_pbr_median_3yr END, 2) AS pbr_vs_sector_3yr
FROM latest l LEFT JOIN now_med n ON n.sector = l.sector LEFT JOIN hist h ON h.sector = l.sector
