-- Raw bars of watchlist 1's items, exactly as typed.
SELECT ingest_seq, symbol, "timestamp" FROM raw_bars
WHERE symbol IN (
  SELECT unnest(string_split(symbols, ',')) FROM watchlists WHERE watchlist_id = 1)
  AND symbol <> ''
