WITH f AS (SELECT object_id, min(update_ts) AS first FROM order_docs GROUP BY object_id),
e AS (SELECT object_id, CAST(row_number() OVER (ORDER BY first, object_id) AS BIGINT) AS id, false AS is_new
      FROM f WHERE first < TIMESTAMP '2026-02-01 00:00:00'),
n AS (SELECT object_id, CAST((SELECT count(*) FROM e) + row_number() OVER (ORDER BY first, object_id) AS BIGINT) AS id, true AS is_new
      FROM f WHERE first >= TIMESTAMP '2026-02-01 00:00:00')
SELECT * FROM e UNION ALL SELECT * FROM n
