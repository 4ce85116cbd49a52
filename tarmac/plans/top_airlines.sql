SELECT aerolinea_nombre AS aerolinea, CAST(SUM(pasajeros) AS BIGINT) AS pasajeros
FROM flight_movements
WHERE fecha BETWEEN DATE '2021-01-01' AND DATE '2022-06-30'
GROUP BY aerolinea_nombre
ORDER BY pasajeros DESC NULLS LAST, aerolinea ASC NULLS FIRST
LIMIT 10
