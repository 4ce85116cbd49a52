SELECT * EXCLUDE (_extract), CAST(year(fecha) AS INTEGER) AS anho, CAST(month(fecha) AS INTEGER) AS mes
FROM flight_movements
