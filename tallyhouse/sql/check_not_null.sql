WITH items AS (
  SELECT object_id, update_ts, unnest(CAST(json_extract(doc, '$.menu[*]') AS JSON[])) AS it FROM restaurant_docs
), found AS (
  SELECT 'user' AS source, object_id AS record, update_ts AS "at", f.field,
         CASE f.field WHEN '_id' THEN json_extract_string(doc, '$._id') WHEN 'name' THEN json_extract_string(doc, '$.name')
                      ELSE json_extract_string(doc, '$.login') END AS v
  FROM user_docs, (VALUES ('_id'), ('name'), ('login')) f(field)
  UNION ALL
  SELECT 'restaurant', object_id, update_ts, f.field,
         CASE f.field WHEN '_id' THEN json_extract_string(doc, '$._id') WHEN 'name' THEN json_extract_string(doc, '$.name')
                      ELSE json_extract_string(doc, '$.update_ts') END
  FROM restaurant_docs, (VALUES ('_id'), ('name'), ('update_ts')) f(field)
  UNION ALL
  SELECT 'menu_item', object_id, update_ts, f.field,
         CASE f.field WHEN '_id' THEN json_extract_string(it, '$._id') WHEN 'name' THEN json_extract_string(it, '$.name')
                      ELSE json_extract_string(it, '$.price') END
  FROM items, (VALUES ('_id'), ('name'), ('price')) f(field)
  UNION ALL
  SELECT 'order', object_id, update_ts, f.field,
         CASE f.field WHEN '_id' THEN json_extract_string(doc, '$._id') WHEN 'date' THEN json_extract_string(doc, '$.date')
                      WHEN 'final_status' THEN json_extract_string(doc, '$.final_status')
                      WHEN 'restaurant.id' THEN json_extract_string(doc, '$.restaurant.id')
                      WHEN 'user.id' THEN json_extract_string(doc, '$.user.id')
                      ELSE json_extract_string(doc, '$.update_ts') END
  FROM order_docs, (VALUES ('_id'), ('date'), ('final_status'), ('restaurant.id'), ('user.id'), ('update_ts')) f(field)
  UNION ALL
  SELECT 'delivery', json_extract_string(body, '$.delivery_id'), fetch_ts, f.field,
         CASE WHEN f.field = 'tip_sum' AND json_type(body, '$.tip_sum') IS NULL THEN 'absent'
              ELSE json_extract_string(body, '$.' || f.field) END
  FROM delivery_feed, (VALUES ('delivery_id'), ('order_id'), ('courier_id'), ('rate'), ('delivery_ts'), ('tip_sum')) f(field)
)
SELECT DISTINCT source, record, "at", field FROM found WHERE v IS NULL
