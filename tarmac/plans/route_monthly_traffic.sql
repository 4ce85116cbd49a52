SELECT aeropuerto AS origin, origen_destino AS destination, CAST(year(fecha) AS INTEGER) AS anho,
       CAST(month(fecha) AS INTEGER) AS mes, COUNT(*) AS departures, CAST(SUM(pasajeros) AS BIGINT) AS pasajeros
FROM flight_movements
WHERE tipo_de_movimiento = 'Despegue'
GROUP BY origin, destination, anho, mes
