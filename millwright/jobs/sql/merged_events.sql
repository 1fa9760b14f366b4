SELECT * EXCLUDE (delivery)
FROM surviving_events
QUALIFY delivery = max(delivery) OVER (PARTITION BY event_id)
