SELECT segment, count(*) AS stocks, round(avg(roe), 1) AS avg_roe FROM (
  SELECT roe, CASE WHEN per IS NULL OR per <= 0 THEN 'No / negative earnings' WHEN per < 8 THEN 'Deep value (<8)'
                   WHEN per < 15 THEN 'Value (8-15)' WHEN per < 25 THEN 'Fair (15-25)'
                   ELSE 'Expensive (>25)' END AS segment
  FROM fct_metrics WHERE snapshot_date = (SELECT max(snapshot_date) FROM fct_metrics))
GROUP BY segment
