-- Every stored row of the kv store.
SELECT symbol, window_start, window_end, avg_price, total_volume, max_price, min_price, batch_id
FROM processed_windows WHERE store = 'kv'
