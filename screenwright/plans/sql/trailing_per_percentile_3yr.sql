-- Each day's PER percentile within the stock's own trailing three years.
SELECT a.ticker, a.price_date, a.per,
       round(CASE WHEN count(*) = 1 THEN 0
                  ELSE (count(*) FILTER (WHERE (b.per IS NULL AND a.per IS NOT NULL) OR b.per < a.per)) / (count(*) - 1) END, 3)
         AS per_percentile_3yr
FROM fct_valuation_daily a JOIN fct_valuation_daily b
  ON b.ticker = a.ticker AND b.price_date <= a.price_date AND b.price_date >= a.price_date - INTERVAL 3 YEAR
GROUP BY a.ticker, a.price_date, a.per
