-- Refused responses and bars with their reason.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM quote_responses ORDER BY response_id),
p AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                  AND json_type(body, '$."Time Series (5min)"') = 'OBJECT'
             THEN json_extract(body, '$."Time Series (5min)"') END AS series
  FROM r
),
e AS (
  SELECT response_id, symbol, bar_time,
    json_extract(series, '$."' || bar_time || '"') ->> '$."1. open"' AS open,
    json_extract(series, '$."' || bar_time || '"') ->> '$."2. high"' AS high,
    json_extract(series, '$."' || bar_time || '"') ->> '$."3. low"' AS low,
    json_extract(series, '$."' || bar_time || '"') ->> '$."4. close"' AS close,
    json_extract(series, '$."' || bar_time || '"') ->> '$."5. volume"' AS volume
  FROM (SELECT response_id, symbol, series, unnest(json_keys(series)) AS bar_time
        FROM p WHERE status_code = 200 AND source = 'intraday' AND series IS NOT NULL)
),
n AS (
  SELECT *,
    CASE WHEN NOT coalesce(regexp_full_match(bar_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'), false)
              OR TRY_CAST(bar_time AS TIMESTAMP) IS NULL THEN 'bad_time'
         WHEN NOT (coalesce(regexp_full_match(open, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'), false)
               AND coalesce(regexp_full_match(high, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'), false)
               AND coalesce(regexp_full_match(low, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'), false)
               AND coalesce(regexp_full_match(close, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'), false)) THEN 'bad_price'
         WHEN NOT coalesce(regexp_full_match(volume, '[0-9]+'), false) OR TRY_CAST(volume AS BIGINT) IS NULL THEN 'bad_volume'
    END AS reason
  FROM e
),
s AS (
  SELECT *,
    CASE WHEN reason IS NOT NULL THEN reason
         WHEN coalesce(length(symbol), 0) = 0 THEN 'bad_symbol'
         WHEN length(symbol) > 10 THEN 'symbol_too_long'
         WHEN TRY_CAST(open AS DECIMAL(18,4)) IS NULL OR TRY_CAST(high AS DECIMAL(18,4)) IS NULL
           OR TRY_CAST(low AS DECIMAL(18,4)) IS NULL OR TRY_CAST(close AS DECIMAL(18,4)) IS NULL THEN 'overflow'
    END AS reject
  FROM n
)
SELECT response_id, NULL::VARCHAR AS bar_time, symbol,
  CASE WHEN status_code <> 200 THEN 'status' ELSE 'not_series' END AS reason
FROM p WHERE status_code <> 200 OR source <> 'intraday' OR series IS NULL
UNION ALL
SELECT response_id, bar_time, symbol, reject FROM s WHERE reject IS NOT NULL
