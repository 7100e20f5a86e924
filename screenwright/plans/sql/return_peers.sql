-- For each stock, the five of its sector whose daily returns moved most like its own.
WITH steps AS (
  SELECT ticker, price_date, adj_close, lag(adj_close) OVER (PARTITION BY ticker ORDER BY price_date) AS before
  FROM fct_price_daily),
returns AS (
  SELECT s.ticker, d.sector, s.price_date, s.adj_close / s.before - 1 AS r
  FROM steps s JOIN dim_company d ON d.ticker = s.ticker AND d.is_current AND d.sector IS NOT NULL
  WHERE s.adj_close > 0 AND s.before > 0 AND isfinite(s.adj_close) AND isfinite(s.before)),
pairs AS (
  SELECT a.ticker, b.ticker AS peer, a.sector, corr(a.r, b.r) AS correlation, count(*) AS common_days
  FROM returns a JOIN returns b ON a.sector = b.sector AND a.price_date = b.price_date AND a.ticker <> b.ticker
  GROUP BY ALL HAVING count(*) >= 252 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r)),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY round(correlation, 12) DESC, peer) AS position FROM pairs)
SELECT ticker, position, peer, sector, correlation, common_days FROM placed WHERE position <= 5
