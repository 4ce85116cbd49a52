SELECT COUNT(*) AS vuelos
FROM flight_movements
WHERE fecha BETWEEN DATE '2021-12-01' AND DATE '2022-01-31'
