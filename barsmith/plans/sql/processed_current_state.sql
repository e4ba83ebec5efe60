-- Each store's current window table.
SELECT store, symbol, window_start, window_end, avg_price, total_volume, max_price, min_price, batch_id FROM (
  SELECT *, row_number() OVER (
    PARTITION BY store, symbol, window_start
    ORDER BY batch_id DESC, total_volume DESC NULLS LAST, avg_price DESC NULLS LAST) AS rn
  FROM processed_windows)
WHERE rn = 1
