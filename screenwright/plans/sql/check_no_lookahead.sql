SELECT ticker, snapshot_date, fundamentals_asof_date FROM fct_financials_snapshot
WHERE fundamentals_asof_date > snapshot_date
