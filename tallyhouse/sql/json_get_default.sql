SELECT fetch_ts, row_offset, json_extract_string(body, '$.delivery_id') AS delivery_id,
       CASE WHEN json_type(body, '$.tip_sum') IS NULL THEN 'absent'
            WHEN json_type(body, '$.tip_sum') = 'NULL' THEN 'null' ELSE 'value' END AS tip_state,
       CASE WHEN json_type(body, '$.tip_sum') IS NULL THEN CAST(0 AS DECIMAL(14,2))
            ELSE TRY_CAST(json_extract_string(body, '$.tip_sum') AS DECIMAL(14,2)) END AS tip_sum
FROM delivery_feed
