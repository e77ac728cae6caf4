SELECT object_id, update_ts FROM (
  SELECT object_id, update_ts, doc FROM order_docs
  QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC, doc DESC) = 1
) WHERE json_extract_string(doc, '$.final_status') = 'CLOSED'
