-- Windows that the kv and rel stores hold differently.
WITH resolved AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY store, symbol, window_start
      ORDER BY batch_id DESC, total_volume DESC NULLS LAST, avg_price DESC NULLS LAST) AS rn
    FROM processed_windows)
  WHERE rn = 1
),
kv AS (SELECT * FROM resolved WHERE store = 'kv'),
rel AS (SELECT * FROM resolved WHERE store = 'rel')
SELECT coalesce(kv.symbol, rel.symbol) AS symbol, coalesce(kv.window_start, rel.window_start) AS window_start,
  CASE WHEN rel.symbol IS NULL THEN 'kv_only'
       WHEN kv.symbol IS NULL THEN 'rel_only'
       ELSE 'differ' END AS status
FROM kv FULL OUTER JOIN rel ON kv.symbol = rel.symbol AND kv.window_start = rel.window_start
WHERE kv.symbol IS NULL OR rel.symbol IS NULL
   OR kv.avg_price IS DISTINCT FROM rel.avg_price
   OR kv.total_volume IS DISTINCT FROM rel.total_volume
   OR kv.max_price IS DISTINCT FROM rel.max_price
   OR kv.min_price IS DISTINCT FROM rel.min_price
