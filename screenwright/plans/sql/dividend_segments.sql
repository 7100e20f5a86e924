SELECT segment, count(*) AS stocks, round(avg(debt_ratio), 0) AS avg_debt_ratio FROM (
  SELECT debt_ratio, CASE WHEN dividend_yield IS NULL THEN 'Non-payer' WHEN dividend_yield < 2 THEN 'Payer <2%'
                          WHEN dividend_yield < 4 THEN 'Payer 2-4%' ELSE 'Payer >4%' END AS segment
  FROM fct_metrics WHERE snapshot_date = (SELECT max(snapshot_date) FROM fct_metrics))
GROUP BY segment
