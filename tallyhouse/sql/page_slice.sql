WITH run AS (
  SELECT row_offset, json_extract_string(body, '$._id') AS courier_id, json_extract_string(body, '$.name') AS name
  FROM courier_feed WHERE fetch_ts = (SELECT max(fetch_ts) FROM courier_feed)
), listing AS (
  SELECT courier_id, name FROM run WHERE courier_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY courier_id ORDER BY row_offset DESC) = 1
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY CAST(courier_id AS BLOB)) - 1 AS INTEGER) AS position, courier_id, name FROM listing
)
SELECT position, courier_id, name FROM ranked WHERE position >= 50 AND position < 100
