WITH run AS (
  SELECT row_offset, body, fetch_ts, json_extract_string(body, '$._id') AS k
  FROM courier_feed WHERE fetch_ts = (SELECT max(fetch_ts) FROM courier_feed)
), per AS (
  SELECT k, arg_max(body, row_offset) AS object_value, min(row_offset) AS first_offset, max(fetch_ts) AS load_ts
  FROM run WHERE k IS NOT NULL GROUP BY k
)
SELECT CAST(row_number() OVER (ORDER BY first_offset) AS BIGINT) AS id, k AS object_id, object_value, load_ts FROM per
