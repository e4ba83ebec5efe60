-- Raw table after a last-wins upsert: highest ingest_seq per key.
SELECT symbol, "timestamp", open, high, low, close, volume, ingest_seq FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY ingest_seq DESC) AS rn FROM raw_bars)
WHERE rn = 1
