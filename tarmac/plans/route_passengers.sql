SELECT aeropuerto AS origin, origen_destino AS destination, COUNT(*) AS departures, CAST(SUM(pasajeros) AS BIGINT) AS pasajeros
FROM flight_movements
WHERE tipo_de_movimiento = 'Despegue'
GROUP BY aeropuerto, origen_destino
