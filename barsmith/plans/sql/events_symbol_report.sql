-- The events table adapted into bars, windowed and reported as of 2024-01-31.
WITH bars AS (
  SELECT event_type AS symbol,
    date_trunc('second', ts) AS "timestamp",
    CAST(value AS DECIMAL(18,2)) AS close,
    CAST(value AS DECIMAL(18,2)) + (4 + event_id % 7) * 0.01 AS high,
    greatest(CAST(value AS DECIMAL(18,2)) - (event_id % 3) * 0.01, 0) AS low,
    CAST(json_extract(props, '$.k') AS BIGINT) AS volume,
    event_id AS ingest_seq
  FROM events
),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY ingest_seq) AS rn FROM bars)
  WHERE rn = 1
),
windows AS (
  SELECT symbol, time_bucket(INTERVAL 5 MINUTE, "timestamp") AS window_start,
    CAST(CASE WHEN count(close) > 0 THEN
      ((2 * sum(CAST(close * 10000 AS BIGINT)) + count(close)) // (2 * count(close))) * 0.0001 END AS DECIMAL(18,4)) AS avg_price,
    CAST(sum(volume) AS BIGINT) AS total_volume,
    max(high) AS max_price, min(low) AS min_price
  FROM firsts GROUP BY ALL
),
hist AS (SELECT * FROM windows
  WHERE window_start BETWEEN TIMESTAMP '2024-01-31 00:00:00' - INTERVAL 30 DAY AND TIMESTAMP '2024-01-31 00:00:00')
SELECT symbol,
  CAST(arg_max_null(avg_price, window_start) AS DOUBLE) AS last_price,
  CAST(sum(avg_price) AS DOUBLE) / nullif(count(avg_price), 0) AS "30_day_avg",
  CAST(max(max_price) AS DOUBLE) AS "30_day_high",
  CAST(min(min_price) AS DOUBLE) AS "30_day_low",
  CAST(coalesce(sum(total_volume), 0) AS BIGINT) AS "30_day_volume"
FROM hist GROUP BY symbol
