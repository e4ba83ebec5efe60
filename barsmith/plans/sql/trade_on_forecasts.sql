-- Steps between current windows, each held if the last forecast known at its start is above 0.
WITH w AS (
  SELECT symbol, window_start, CAST(avg_price AS DOUBLE) AS price FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, window_start ORDER BY batch_id DESC, total_volume DESC NULLS LAST, avg_price DESC NULLS LAST) AS rn
    FROM processed_windows WHERE store = 'kv')
  WHERE rn = 1 AND avg_price > 0
),
s AS (SELECT *, lead(price) OVER (PARTITION BY symbol ORDER BY window_start) / price AS growth FROM w),
p AS (
  SELECT symbol, predicted_at, arg_max(predicted_change, prediction_id) AS forecast
  FROM prediction_log WHERE predicted_change IS NOT NULL AND NOT isnan(predicted_change) GROUP BY ALL
),
t AS (SELECT s.*, coalesce(p.forecast > 0, false) AS held FROM s ASOF LEFT JOIN p ON s.symbol = p.symbol AND s.window_start >= p.predicted_at WHERE growth IS NOT NULL)
SELECT symbol, count(*) AS n_steps, count(*) FILTER (held) AS n_held, coalesce(product(growth) FILTER (held), 1) AS traded_value, product(growth) AS held_value
FROM t GROUP BY symbol
