SELECT t.event_type, CAST(coalesce(max(o.id), -1) AS BIGINT) AS mark
FROM (VALUES ('bonus_transaction'), ('user_rank'), ('user_balance'), ('*')) t(event_type)
LEFT JOIN bonus_outbox o ON (t.event_type = '*' OR o.event_type = t.event_type) AND o.id > -1
GROUP BY t.event_type
