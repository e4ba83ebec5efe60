-- One row per series entry of each bar-yielding response.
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
)
SELECT * FROM e
