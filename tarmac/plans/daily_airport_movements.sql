SELECT aeropuerto, fecha, COUNT(*) AS movements,
       COUNT(*) FILTER (WHERE tipo_de_movimiento = 'Despegue') AS takeoffs,
       COUNT(*) FILTER (WHERE tipo_de_movimiento = 'Aterrizaje') AS landings,
       CAST(SUM(pasajeros) AS BIGINT) AS pasajeros
FROM flight_movements
GROUP BY aeropuerto, fecha
