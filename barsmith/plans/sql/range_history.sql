-- Current kv windows wholly inside the 30 days before 2025-03-15.
WITH cur AS (
  SELECT symbol, window_start, window_end, avg_price, total_volume, max_price, min_price
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY symbol, window_start
      ORDER BY batch_id DESC, total_volume DESC NULLS LAST, avg_price DESC NULLS LAST) AS rn
    FROM processed_windows WHERE store = 'kv')
  WHERE rn = 1
),
hist AS (
  SELECT * FROM cur
  WHERE window_start BETWEEN TIMESTAMP '2025-03-15 00:00:00' - INTERVAL 30 DAY AND TIMESTAMP '2025-03-15 00:00:00'
)
SELECT symbol, window_start, window_end, avg_price, total_volume, max_price, min_price FROM cur
WHERE window_start >= TIMESTAMP '2025-02-13 00:00:00' AND window_end <= TIMESTAMP '2025-03-15 00:00:00'
