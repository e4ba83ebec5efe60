-- Windows of last versions that differ from those of first versions.
WITH v AS (
  SELECT *, time_bucket(INTERVAL 5 MINUTE, "timestamp") AS window_start,
    row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY ingest_seq) AS up,
    row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY ingest_seq DESC) AS down
  FROM raw_bars
),
w AS (
  SELECT symbol, window_start, last,
    CAST(CASE WHEN count(close) > 0 THEN ((2 * sum(CAST(close * 10000 AS BIGINT)) + count(close)) // (2 * count(close))) * 0.0001 END AS DECIMAL(18,4)) AS avg_price,
    CAST(sum(volume) AS BIGINT) AS total_volume, max(high) AS max_price, min(low) AS min_price
  FROM (SELECT *, false AS last FROM v WHERE up = 1 UNION ALL SELECT *, true AS last FROM v WHERE down = 1)
  GROUP BY ALL
)
SELECT n.symbol, n.window_start, n.avg_price, n.total_volume, n.max_price, n.min_price,
  o.avg_price AS old_avg_price, o.total_volume AS old_total_volume, o.max_price AS old_max_price, o.min_price AS old_min_price
FROM w n JOIN w o ON n.symbol = o.symbol AND n.window_start = o.window_start AND n.last AND NOT o.last
WHERE (n.avg_price, n.total_volume, n.max_price, n.min_price) IS DISTINCT FROM (o.avg_price, o.total_volume, o.max_price, o.min_price)
