SELECT CAST(SUM(pasajeros) AS BIGINT) AS pasajeros
FROM flight_movements
WHERE fecha BETWEEN DATE '2021-01-01' AND DATE '2022-06-30'
  AND aerolinea_nombre = 'AEROLINEAS ARGENTINAS SA'
