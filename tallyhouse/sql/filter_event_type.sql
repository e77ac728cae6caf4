SELECT id, event_ts, event_type, event_value FROM bonus_outbox
WHERE event_type = 'bonus_transaction' AND id > -1
