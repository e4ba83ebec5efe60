-- Every kv row appended once, with its batch.
SELECT batch_id, symbol, window_start, window_end, avg_price, total_volume, max_price, min_price
FROM processed_windows WHERE store = 'kv'
