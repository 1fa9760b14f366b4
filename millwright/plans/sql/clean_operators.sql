SELECT * EXCLUDE (delivery, place) FROM ranked_operators WHERE delivery = 1 AND place = 1
