-- Pearson's correlation of daily changes over the common dates of every two symbols.
WITH b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY ingest_seq DESC) AS rn FROM raw_bars) WHERE rn = 1),
d AS (
  SELECT symbol, CAST("timestamp" AS DATE) AS date, CAST(arg_max(close, "timestamp") FILTER (close IS NOT NULL) AS DOUBLE) AS close FROM b GROUP BY ALL
),
c AS (SELECT symbol, date, close / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY date), 0) - 1 AS change FROM d)
SELECT x.symbol AS symbol_a, y.symbol AS symbol_b, count(*) AS n_days,
  CASE WHEN min(x.change) < max(x.change) AND min(y.change) < max(y.change) THEN corr(x.change, y.change) END AS correlation
FROM c x JOIN c y ON x.date = y.date AND x.symbol < y.symbol AND x.change IS NOT NULL AND y.change IS NOT NULL
GROUP BY ALL
