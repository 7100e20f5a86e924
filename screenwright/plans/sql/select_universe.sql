-- The fetch universe: largest US listings, then empty and preferred symbols dropped.
SELECT symbol, market_cap, exchange FROM (
  SELECT * FROM screener_listings WHERE exchange IN ('NMS', 'NYQ') AND market_cap > 0
  ORDER BY market_cap DESC, symbol ASC NULLS LAST LIMIT 1000)
WHERE symbol IS NOT NULL AND symbol <> '' AND NOT contains(symbol, '-P')
