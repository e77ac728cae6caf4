SELECT object_id, update_ts, doc FROM user_docs
QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY update_ts, doc) = 1
