SELECT price_date, close,
       max(close) OVER (ORDER BY price_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_high
FROM fct_price_daily WHERE ticker = 'QXZ'
