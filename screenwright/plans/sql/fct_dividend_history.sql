-- Dividends per ticker and ex-date year from each ticker's newest dividends fetch with rows.
WITH newest AS (
  SELECT d.* FROM stg_dividends d
  JOIN (SELECT ticker, max(snapshot_date) AS sd FROM stg_dividends GROUP BY ticker) a
    ON a.ticker = d.ticker AND a.sd = d.snapshot_date
  JOIN (SELECT ticker, snapshot_date, max(ingested_at) AS ia FROM stg_dividends GROUP BY ALL) b
    ON b.ticker = d.ticker AND b.snapshot_date = d.snapshot_date AND b.ia = d.ingested_at)
SELECT ticker, CAST(year(ex_date) AS BIGINT) AS fiscal_year, sum(dividend) AS dividend_per_share,
       count(*) AS num_payments
FROM newest GROUP BY ticker, year(ex_date)
