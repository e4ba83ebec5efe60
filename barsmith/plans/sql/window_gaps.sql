-- Missing 5-minute windows between each symbol's first and last window of a day.
WITH cur AS (
  SELECT symbol, window_start
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY symbol, window_start
      ORDER BY batch_id DESC, total_volume DESC NULLS LAST, avg_price DESC NULLS LAST) AS rn
    FROM processed_windows WHERE store = 'kv')
  WHERE rn = 1
    AND window_start BETWEEN TIMESTAMP '2025-03-15 00:00:00' - INTERVAL 30 DAY AND TIMESTAMP '2025-03-15 00:00:00'
),
spans AS (
  SELECT symbol, CAST(window_start AS DATE) AS day, min(window_start) AS lo, max(window_start) AS hi
  FROM cur GROUP BY ALL
),
expected AS (
  SELECT symbol, day, unnest(generate_series(lo, hi, INTERVAL 5 MINUTE)) AS window_start FROM spans
)
SELECT e.symbol, e.day, e.window_start FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.symbol = e.symbol AND c.window_start = e.window_start)
