SELECT * EXCLUDE (delivery) FROM surviving_readings WHERE delivery = 1
