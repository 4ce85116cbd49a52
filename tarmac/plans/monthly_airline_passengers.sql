SELECT aerolinea_nombre, CAST(year(fecha) AS INTEGER) AS anho, CAST(month(fecha) AS INTEGER) AS mes,
       CAST(SUM(pasajeros) AS BIGINT) AS pasajeros, COUNT(*) AS movements
FROM flight_movements
GROUP BY aerolinea_nombre, anho, mes
