SELECT CAST(isodow(fecha) AS INTEGER) AS weekday, COUNT(*) AS movements,
       COUNT(*) FILTER (WHERE tipo_de_movimiento = 'Despegue') AS takeoffs,
       CAST(SUM(pasajeros) AS BIGINT) AS pasajeros
FROM flight_movements
GROUP BY weekday
