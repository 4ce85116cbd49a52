SELECT clase_de_vuelo, COUNT(*) AS movements, CAST(SUM(pasajeros) AS BIGINT) AS pasajeros,
       COUNT(*) FILTER (WHERE pasajeros = 0) AS zero_passenger_movements
FROM flight_movements
GROUP BY clase_de_vuelo
