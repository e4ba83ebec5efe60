-- Last 30 days of windows of both stores, each resolved on its own.
SELECT store, symbol, window_start, window_end, avg_price, total_volume, max_price, min_price
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY store, symbol, window_start
    ORDER BY batch_id DESC, total_volume DESC NULLS LAST, avg_price DESC NULLS LAST) AS rn
  FROM processed_windows)
WHERE rn = 1
  AND window_start >= TIMESTAMP '2025-03-15 00:00:00' - INTERVAL 30 DAY
  AND window_end <= TIMESTAMP '2025-03-15 00:00:00'
