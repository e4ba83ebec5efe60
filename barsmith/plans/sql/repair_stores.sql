-- The newest version of each window in either store, and what each store needs to hold it.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY store, symbol, window_start ORDER BY batch_id DESC, total_volume DESC NULLS LAST, avg_price DESC NULLS LAST,
    max_price DESC NULLS LAST, min_price DESC NULLS LAST, window_end DESC NULLS LAST) AS own,
    row_number() OVER (PARTITION BY symbol, window_start ORDER BY batch_id DESC, total_volume DESC NULLS LAST, avg_price DESC NULLS LAST,
    max_price DESC NULLS LAST, min_price DESC NULLS LAST, window_end DESC NULLS LAST) AS overall
  FROM processed_windows WHERE store IN ('kv', 'rel')
),
w AS (SELECT * FROM r WHERE overall = 1),
a AS (
  SELECT w.symbol, w.window_start, s.store, CASE WHEN r.symbol IS NULL THEN 'added'
    WHEN (r.window_end, r.avg_price, r.total_volume, r.max_price, r.min_price) IS DISTINCT FROM (w.window_end, w.avg_price, w.total_volume, w.max_price, w.min_price) THEN 'replaced'
    ELSE 'kept' END AS action
  FROM w CROSS JOIN (VALUES ('kv'), ('rel')) s(store)
  LEFT JOIN r ON r.own = 1 AND r.store = s.store AND r.symbol = w.symbol AND r.window_start = w.window_start
)
SELECT w.symbol, w.window_start, w.window_end, w.avg_price, w.total_volume, w.max_price, w.min_price, k.action AS kv_action, l.action AS rel_action
FROM w JOIN a k ON k.store = 'kv' AND k.symbol = w.symbol AND k.window_start = w.window_start
JOIN a l ON l.store = 'rel' AND l.symbol = w.symbol AND l.window_start = w.window_start
