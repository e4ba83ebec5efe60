-- Each report request answered with the report over its own 30 days.
WITH cur AS (
  SELECT symbol, window_start, window_end, avg_price, total_volume, max_price, min_price
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY symbol, window_start
      ORDER BY batch_id DESC, total_volume DESC NULLS LAST, avg_price DESC NULLS LAST) AS rn
    FROM processed_windows WHERE store = 'kv')
  WHERE rn = 1
)
SELECT r.request_id, r.symbol,
  CAST(arg_max_null(c.avg_price, c.window_start) AS DOUBLE) AS last_price,
  CAST(sum(c.avg_price) AS DOUBLE) / nullif(count(c.avg_price), 0) AS "30_day_avg",
  CAST(max(c.max_price) AS DOUBLE) AS "30_day_high",
  CAST(min(c.min_price) AS DOUBLE) AS "30_day_low",
  CAST(coalesce(sum(c.total_volume), 0) AS BIGINT) AS "30_day_volume"
FROM symbol_requests r
JOIN cur c ON c.symbol = r.symbol
  AND c.window_start BETWEEN r.requested_at - INTERVAL 30 DAY AND r.requested_at
WHERE r.route = 'report'
GROUP BY r.request_id, r.symbol
