-- Every ticker of the company dimension times every Friday of the five pre-launch years.
SELECT t.ticker, CAST(g.d AS DATE) AS snapshot_date
FROM (SELECT DISTINCT ticker FROM dim_company) t,
     generate_series(DATE '2021-07-16', DATE '2026-07-10', INTERVAL 7 DAY) g(d)
