-- Raw bar rows as they come back from the topic.
SELECT ingest_seq, symbol, "timestamp", CAST(open AS DOUBLE) AS open, CAST(high AS DOUBLE) AS high,
  CAST(low AS DOUBLE) AS low, CAST(close AS DOUBLE) AS close, volume
FROM raw_bars
