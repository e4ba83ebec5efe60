-- Report figures with the latest logged prediction made by 2025-03-15.
WITH cur AS (
  SELECT symbol, window_start, window_end, avg_price, total_volume, max_price, min_price
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY symbol, window_start
      ORDER BY batch_id DESC, total_volume DESC NULLS LAST, avg_price DESC NULLS LAST) AS rn
    FROM processed_windows WHERE store = 'kv')
  WHERE rn = 1
),
hist AS (
  SELECT symbol, window_start, avg_price, total_volume, max_price, min_price FROM cur
  WHERE window_start BETWEEN TIMESTAMP '2025-03-15 00:00:00' - INTERVAL 30 DAY AND TIMESTAMP '2025-03-15 00:00:00'
),
filled AS (
  SELECT *,
    last_value(CAST(avg_price AS DOUBLE) IGNORE NULLS) OVER w AS fp,
    last_value(CAST(total_volume AS DOUBLE) IGNORE NULLS) OVER w AS fv
  FROM hist
  WINDOW w AS (PARTITION BY symbol ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
chg AS (
  SELECT symbol, window_start, avg_price, total_volume, max_price, min_price,
    fp / nullif(lag(fp) OVER (PARTITION BY symbol ORDER BY window_start), 0) - 1 AS price_change,
    fv / nullif(lag(fv) OVER (PARTITION BY symbol ORDER BY window_start), 0) - 1 AS volume_change
  FROM filled
),
clean AS (
  SELECT * FROM chg
  WHERE avg_price IS NOT NULL AND total_volume IS NOT NULL AND max_price IS NOT NULL
    AND min_price IS NOT NULL AND price_change IS NOT NULL AND volume_change IS NOT NULL
),
labelled AS (
  SELECT *, lead(price_change) OVER (PARTITION BY symbol ORDER BY window_start) AS label FROM clean
),
trainable AS (SELECT symbol, count(*) AS n_rows FROM hist GROUP BY symbol HAVING count(*) >= 100),
train AS (
  SELECT symbol, window_start, CAST(avg_price AS DOUBLE) AS avg_price, CAST(total_volume AS DOUBLE) AS total_volume,
    CAST(max_price AS DOUBLE) AS max_price, CAST(min_price AS DOUBLE) AS min_price, price_change, volume_change, label
  FROM labelled WHERE label IS NOT NULL AND symbol IN (SELECT symbol FROM trainable)
),
logged AS (
  SELECT symbol, predicted_change FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY predicted_at DESC, prediction_id DESC) AS rn
    FROM prediction_log WHERE predicted_at <= TIMESTAMP '2025-03-15 00:00:00') WHERE rn = 1
),
report AS (
  SELECT symbol,
    CAST(arg_max_null(avg_price, window_start) AS DOUBLE) AS last_price,
    CAST(sum(avg_price) AS DOUBLE) / nullif(count(avg_price), 0) AS "30_day_avg",
    CAST(max(max_price) AS DOUBLE) AS "30_day_high",
    CAST(min(min_price) AS DOUBLE) AS "30_day_low"
  FROM hist GROUP BY symbol
)
SELECT symbol, r.last_price, r."30_day_avg", r."30_day_high", r."30_day_low", l.predicted_change
FROM report r LEFT JOIN logged l USING (symbol)
