-- Windows of every bar's last version that no store holds.
WITH b AS (
  SELECT *, time_bucket(INTERVAL 5 MINUTE, "timestamp") AS window_start
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY ingest_seq DESC) AS rn FROM raw_bars) WHERE rn = 1 AND "timestamp" IS NOT NULL
)
SELECT symbol, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
  CAST(CASE WHEN count(close) > 0 THEN ((2 * sum(CAST(close * 10000 AS BIGINT)) + count(close)) // (2 * count(close))) * 0.0001 END AS DECIMAL(18,4)) AS avg_price,
  CAST(sum(volume) AS BIGINT) AS total_volume, max(high) AS max_price, min(low) AS min_price
FROM b WHERE NOT EXISTS (SELECT 1 FROM processed_windows p WHERE p.symbol IS NOT DISTINCT FROM b.symbol AND p.window_start = b.window_start)
GROUP BY symbol, window_start
