-- The rel store upserted by (symbol, window_start), latest batch winning.
SELECT symbol, window_start, window_end, avg_price, total_volume, max_price, min_price FROM (
  SELECT *, row_number() OVER (
    PARTITION BY symbol, window_start
    ORDER BY batch_id DESC, total_volume DESC NULLS LAST, avg_price DESC NULLS LAST) AS rn
  FROM processed_windows WHERE store = 'rel')
WHERE rn = 1
