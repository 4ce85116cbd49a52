SELECT d.provincia, COUNT(*) AS movements, CAST(SUM(f.pasajeros) AS BIGINT) AS pasajeros
FROM flight_movements f
JOIN airport_details_clean d ON f.aeropuerto = d.aeropuerto
GROUP BY d.provincia
