-- Age of the price and filing behind each row of the metrics, and whether its currencies were known.
WITH priced AS (
  SELECT m.ticker, m.snapshot_date, max(p.price_date) AS price_date
  FROM fct_metrics m LEFT JOIN fct_price_daily p ON p.ticker = m.ticker AND p.price_date <= m.snapshot_date
  GROUP BY ALL),
traded AS (SELECT DISTINCT price_date AS day FROM fct_price_daily WHERE isodow(price_date) <= 5),
quote AS (
  SELECT ticker, snapshot_date, arg_max(struct_pack(a := currency, b := financial_currency), ingested_at) AS c
  FROM stg_quote GROUP BY ALL)
SELECT p.ticker, p.snapshot_date, p.price_date,
       CASE WHEN p.price_date IS NOT NULL THEN
         (SELECT count(*) FROM traded t WHERE t.day > p.price_date AND t.day <= p.snapshot_date) END AS trading_days_behind,
       f.income_period_end AS period_end, p.snapshot_date - f.income_period_end > 455 AS filing_overdue,
       coalesce(q.c.a IS NOT NULL AND q.c.b IS NOT NULL, false) AS currency_checked
FROM priced p
LEFT JOIN fct_financials_snapshot f ON f.ticker = p.ticker AND f.snapshot_date = p.snapshot_date
LEFT JOIN quote q ON q.ticker = p.ticker AND q.snapshot_date = p.snapshot_date
