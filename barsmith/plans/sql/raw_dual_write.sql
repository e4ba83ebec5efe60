-- Both stores of the dual write: first-wins and last-wins per key.
SELECT 'first' AS store, symbol, "timestamp", open, high, low, close, volume, ingest_seq FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY ingest_seq) AS rn FROM raw_bars)
WHERE rn = 1
UNION ALL
SELECT 'last' AS store, symbol, "timestamp", open, high, low, close, volume, ingest_seq FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY ingest_seq DESC) AS rn FROM raw_bars)
WHERE rn = 1
