-- One candle per symbol and date from each bar's last delivery.
WITH b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY ingest_seq DESC) AS rn FROM raw_bars) WHERE rn = 1),
d AS (
  SELECT symbol, CAST("timestamp" AS DATE) AS date,
    arg_min(open, "timestamp") FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
    arg_max(close, "timestamp") FILTER (close IS NOT NULL) AS close, CAST(sum(volume) AS BIGINT) AS volume
  FROM b GROUP BY ALL
)
SELECT *, CAST(close AS DOUBLE) / nullif(CAST(lag(close) OVER (PARTITION BY symbol ORDER BY date) AS DOUBLE), 0) - 1 AS change FROM d
