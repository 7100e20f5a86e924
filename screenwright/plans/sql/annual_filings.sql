-- Eight line items per fiscal period from each ticker's newest financials fetch.
WITH newest AS (
  SELECT f.* FROM stg_financials f
  JOIN (SELECT ticker, max(snapshot_date) AS sd FROM stg_financials GROUP BY ticker) a
    ON a.ticker = f.ticker AND a.sd = f.snapshot_date
  JOIN (SELECT ticker, snapshot_date, max(ingested_at) AS ia FROM stg_financials GROUP BY ALL) b
    ON b.ticker = f.ticker AND b.snapshot_date = f.snapshot_date AND b.ia = f.ingested_at)
SELECT ticker, period_end, CAST(period_end + INTERVAL 90 DAY AS DATE) AS filing_date,
       max(value) FILTER (WHERE statement = 'income_stmt' AND line_item = 'Net Income') AS net_income,
       max(value) FILTER (WHERE statement = 'income_stmt' AND line_item = 'Total Revenue') AS total_revenue,
       max(value) FILTER (WHERE statement = 'income_stmt' AND line_item = 'Diluted Average Shares') AS shares_outstanding,
       max(value) FILTER (WHERE statement = 'balance_sheet' AND line_item = 'Stockholders Equity') AS stockholders_equity,
       max(value) FILTER (WHERE statement = 'balance_sheet' AND line_item = 'Total Debt') AS total_debt,
       max(value) FILTER (WHERE statement = 'balance_sheet' AND line_item = 'Total Assets') AS total_assets,
       max(value) FILTER (WHERE statement = 'balance_sheet' AND line_item = 'Total Liabilities Net Minority Interest') AS total_liabilities,
       max(value) FILTER (WHERE statement = 'cashflow' AND line_item = 'Free Cash Flow') AS free_cash_flow
FROM newest WHERE period_end IS NOT NULL
GROUP BY ticker, period_end
