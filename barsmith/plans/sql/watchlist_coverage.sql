-- Per watchlist: distinct non-empty items and those with history.
WITH cur AS (
  SELECT symbol, window_start, window_end, avg_price, total_volume, max_price, min_price
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY symbol, window_start
      ORDER BY batch_id DESC, total_volume DESC NULLS LAST, avg_price DESC NULLS LAST) AS rn
    FROM processed_windows WHERE store = 'kv')
  WHERE rn = 1
),
hist AS (SELECT DISTINCT symbol FROM cur
  WHERE window_start BETWEEN TIMESTAMP '2025-03-15 00:00:00' - INTERVAL 30 DAY AND TIMESTAMP '2025-03-15 00:00:00'),
items AS (SELECT DISTINCT watchlist_id, unnest(string_split(symbols, ',')) AS symbol FROM watchlists)
SELECT w.watchlist_id,
  count(DISTINCT i.symbol) FILTER (WHERE i.symbol <> '') AS n_items,
  count(DISTINCT i.symbol) FILTER (WHERE i.symbol <> '' AND i.symbol IN (SELECT symbol FROM hist)) AS n_covered
FROM watchlists w LEFT JOIN items i ON i.watchlist_id = w.watchlist_id
GROUP BY w.watchlist_id
