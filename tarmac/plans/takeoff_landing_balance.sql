SELECT aeropuerto, CAST(year(fecha) AS INTEGER) AS anho, CAST(month(fecha) AS INTEGER) AS mes,
       COUNT(*) FILTER (WHERE tipo_de_movimiento = 'Despegue') AS takeoffs,
       COUNT(*) FILTER (WHERE tipo_de_movimiento = 'Aterrizaje') AS landings,
       COUNT(*) FILTER (WHERE tipo_de_movimiento = 'Despegue') - COUNT(*) FILTER (WHERE tipo_de_movimiento = 'Aterrizaje') AS balance
FROM flight_movements
GROUP BY aeropuerto, anho, mes
