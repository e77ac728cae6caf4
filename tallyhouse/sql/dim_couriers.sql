{{detail_layer}}
, first_seen AS (
  SELECT json_extract_string(body, '$._id') AS courier_id, min((fetch_ts, row_offset)) AS f
  FROM courier_feed WHERE json_extract_string(body, '$._id') IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY fs.f, fs.courier_id) AS BIGINT) AS id, n.courier_id, n.courier_name
FROM courier_names n JOIN first_seen fs USING (courier_id)
