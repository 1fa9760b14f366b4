SELECT * EXCLUDE (reason_norm), count(event_id) OVER reading AS covering_windows
FROM readings_in_windows
WINDOW reading AS (PARTITION BY timestamp_ts, factory_id, line_id, order_id, product_id)
QUALIFY row_number() OVER (reading ORDER BY start_ts DESC, event_id) = 1
