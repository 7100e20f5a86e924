SELECT ticker, snapshot_date, is_reconstructed FROM fct_financials_snapshot
WHERE snapshot_date < DATE '2026-07-14' AND is_reconstructed IS NOT TRUE
