-- Bars whose copies on the topic disagree, first against last copy.
WITH m AS (
  SELECT msg_id, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j
  FROM bar_messages
),
t AS (
  SELECT msg_id, j->>'symbol' AS sym, j->>'timestamp' AS ts_text,
    CASE WHEN json_type(j, '$.open') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'open' AS DOUBLE) END AS o, CASE WHEN json_type(j, '$.high') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'high' AS DOUBLE) END AS h,
    CASE WHEN json_type(j, '$.low') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'low' AS DOUBLE) END AS l, CASE WHEN json_type(j, '$.close') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'close' AS DOUBLE) END AS c,
    CASE WHEN json_type(j, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'price' AS DOUBLE) END AS p, CASE WHEN json_type(j, '$.volume') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'volume' AS DOUBLE) END AS v,
    j->>'open' AS o_t, j->>'high' AS h_t, j->>'low' AS l_t, j->>'close' AS c_t, j->>'price' AS p_t
  FROM m
),
f AS (
  SELECT msg_id, sym, ts_text,
    CASE WHEN isfinite(o) THEN o END AS o, CASE WHEN isfinite(h) THEN h END AS h,
    CASE WHEN isfinite(l) THEN l END AS l, CASE WHEN isfinite(c) THEN c END AS c,
    CASE WHEN isfinite(p) THEN p END AS p, CASE WHEN isfinite(v) THEN v END AS v,
    o_t, h_t, l_t, c_t, p_t,
    sym IS NOT NULL
      AND coalesce(regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'), false)
      AND TRY_CAST(ts_text AS TIMESTAMP) IS NOT NULL AS ok
  FROM t
),
d AS (
  SELECT msg_id, ok,
    CASE WHEN ok THEN sym END AS symbol,
    CASE WHEN ok THEN TRY_CAST(ts_text AS TIMESTAMP) END AS "timestamp",
    CASE WHEN ok THEN coalesce(p, c) END AS price,
    CASE WHEN ok THEN o END AS open, CASE WHEN ok THEN h END AS high,
    CASE WHEN ok THEN l END AS low, CASE WHEN ok THEN c END AS close,
    CASE WHEN ok THEN v END AS volume,
    CASE WHEN ok THEN (CASE WHEN p IS NOT NULL THEN p_t WHEN c IS NOT NULL THEN c_t END) END AS price_t,
    o_t, h_t, l_t, c_t
  FROM f
),
ok AS (SELECT * FROM d WHERE ok)
SELECT symbol, "timestamp", count(*) AS copies,
  arg_min_null(close, msg_id) AS first_close, arg_min_null(volume, msg_id) AS first_volume,
  arg_max_null(close, msg_id) AS last_close, arg_max_null(volume, msg_id) AS last_volume
FROM ok GROUP BY symbol, "timestamp"
HAVING count(DISTINCT (coalesce(open::VARCHAR, 'null'), coalesce(high::VARCHAR, 'null'), coalesce(low::VARCHAR, 'null'),
                       coalesce(close::VARCHAR, 'null'), coalesce(volume::VARCHAR, 'null'))) > 1
