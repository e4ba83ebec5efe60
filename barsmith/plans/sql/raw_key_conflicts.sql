-- Raw keys delivered more than once with differing values.
WITH versions AS (
  SELECT symbol, "timestamp", open, high, low, close, volume,
    count(*) AS n, min(ingest_seq) AS first_seq, max(ingest_seq) AS last_seq
  FROM raw_bars GROUP BY ALL
)
SELECT symbol, "timestamp", CAST(sum(n) AS BIGINT) AS n_deliveries, count(*) AS n_versions,
  min(first_seq) AS first_seq, max(last_seq) AS last_seq
FROM versions GROUP BY symbol, "timestamp" HAVING count(*) > 1
