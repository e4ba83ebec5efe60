-- The trailing report straight from raw deliveries.
WITH bars AS (
  SELECT symbol, "timestamp", open, high, low, close, volume, ingest_seq FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY ingest_seq) AS rn FROM raw_bars)
  WHERE rn = 1
),
windows AS (
  SELECT symbol,
    time_bucket(INTERVAL 5 MINUTE, "timestamp") AS window_start,
    time_bucket(INTERVAL 5 MINUTE, "timestamp") + INTERVAL 5 MINUTE AS window_end,
    CAST(CASE WHEN count(close) > 0 THEN
      ((2 * sum(CAST(close * 10000 AS BIGINT)) + count(close)) // (2 * count(close))) * 0.0001 END AS DECIMAL(18,4)) AS avg_price,
    CAST(sum(volume) AS BIGINT) AS total_volume,
    max(high) AS max_price,
    min(low) AS min_price
  FROM bars GROUP BY ALL
),
hist AS (SELECT * FROM windows
  WHERE window_start BETWEEN TIMESTAMP '2025-03-15 00:00:00' - INTERVAL 30 DAY AND TIMESTAMP '2025-03-15 00:00:00')
SELECT symbol,
  CAST(arg_max_null(avg_price, window_start) AS DOUBLE) AS last_price,
  CAST(sum(avg_price) AS DOUBLE) / nullif(count(avg_price), 0) AS "30_day_avg",
  CAST(max(max_price) AS DOUBLE) AS "30_day_high",
  CAST(min(min_price) AS DOUBLE) AS "30_day_low",
  CAST(coalesce(sum(total_volume), 0) AS BIGINT) AS "30_day_volume"
FROM hist GROUP BY symbol
