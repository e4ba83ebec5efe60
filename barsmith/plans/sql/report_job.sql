-- The served report: same figures as the symbol report.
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
SELECT symbol,
  CAST(arg_max_null(avg_price, window_start) AS DOUBLE) AS last_price,
  CAST(sum(avg_price) AS DOUBLE) / nullif(count(avg_price), 0) AS "30_day_avg",
  CAST(max(max_price) AS DOUBLE) AS "30_day_high",
  CAST(min(min_price) AS DOUBLE) AS "30_day_low",
  CAST(coalesce(sum(total_volume), 0) AS BIGINT) AS "30_day_volume"
FROM hist GROUP BY symbol
