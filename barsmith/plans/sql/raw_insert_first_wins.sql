-- Raw table after a first-wins load: lowest ingest_seq per key.
WITH bars AS (
  SELECT symbol, "timestamp", open, high, low, close, volume, ingest_seq FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY ingest_seq) AS rn FROM raw_bars)
  WHERE rn = 1
)
SELECT * FROM bars
