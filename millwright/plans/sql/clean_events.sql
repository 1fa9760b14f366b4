SELECT * EXCLUDE (delivery) FROM surviving_events WHERE delivery = 1
