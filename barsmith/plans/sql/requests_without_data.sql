-- Requests whose symbol has no current window in the 30 days before arrival.
WITH cur AS (
  SELECT symbol, window_start, window_end, avg_price, total_volume, max_price, min_price
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY symbol, window_start
      ORDER BY batch_id DESC, total_volume DESC NULLS LAST, avg_price DESC NULLS LAST) AS rn
    FROM processed_windows WHERE store = 'kv')
  WHERE rn = 1
)
SELECT r.request_id, r.route, r.symbol FROM symbol_requests r
WHERE NOT EXISTS (
  SELECT 1 FROM cur c WHERE c.symbol = r.symbol
    AND c.window_start BETWEEN r.requested_at - INTERVAL 30 DAY AND r.requested_at)
