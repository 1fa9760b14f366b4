SELECT * EXCLUDE (delivery)
FROM surviving_readings
QUALIFY delivery = max(delivery) OVER (
    PARTITION BY timestamp_ts, factory_id, line_id, order_id, product_id
)
