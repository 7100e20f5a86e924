SELECT segment, count(*) AS stocks FROM (
  SELECT CASE WHEN p < 0.20 THEN 'Cheap vs self (<20%)' WHEN p > 0.80 THEN 'Rich vs self (>80%)'
              ELSE 'Mid range' END AS segment
  FROM (SELECT ticker, arg_max(per_percentile_vs_history, price_date) AS p FROM mart_price_history GROUP BY ticker))
GROUP BY segment
