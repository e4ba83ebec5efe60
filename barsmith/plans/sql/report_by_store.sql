-- The trailing report of each store side by side per symbol.
WITH resolved AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY store, symbol, window_start
      ORDER BY batch_id DESC, total_volume DESC NULLS LAST, avg_price DESC NULLS LAST) AS rn
    FROM processed_windows
    WHERE window_start BETWEEN TIMESTAMP '2025-03-15 00:00:00' - INTERVAL 30 DAY AND TIMESTAMP '2025-03-15 00:00:00')
  WHERE rn = 1
),
report AS (
  SELECT store, symbol,
    CAST(arg_max_null(avg_price, window_start) AS DOUBLE) AS last_price,
    CAST(sum(avg_price) AS DOUBLE) / nullif(count(avg_price), 0) AS avg30,
    CAST(coalesce(sum(total_volume), 0) AS BIGINT) AS vol30
  FROM resolved GROUP BY store, symbol
),
kv AS (SELECT * FROM report WHERE store = 'kv'),
rel AS (SELECT * FROM report WHERE store = 'rel')
SELECT coalesce(kv.symbol, rel.symbol) AS symbol,
  kv.last_price AS kv_last_price, kv.avg30 AS kv_30_day_avg, kv.vol30 AS kv_30_day_volume,
  rel.last_price AS rel_last_price, rel.avg30 AS rel_30_day_avg, rel.vol30 AS rel_30_day_volume,
  coalesce(kv.vol30, 0) - coalesce(rel.vol30, 0) AS volume_gap
FROM kv FULL OUTER JOIN rel ON kv.symbol = rel.symbol
