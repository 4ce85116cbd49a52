SELECT * EXCLUDE (_extract) FROM flight_movements
