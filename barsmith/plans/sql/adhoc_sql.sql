-- The example ad-hoc question: stored rows and latest batch per store and symbol.
SELECT store, symbol, count(*) AS stored_rows, max(batch_id) AS latest_batch
FROM processed_windows
WHERE window_start >= TIMESTAMP '2025-02-13 00:00:00'
GROUP BY store, symbol
