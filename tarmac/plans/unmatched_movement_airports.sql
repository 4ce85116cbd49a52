SELECT 'aeropuerto' AS role, aeropuerto AS code, COUNT(*) AS movements, CAST(SUM(pasajeros) AS BIGINT) AS pasajeros
FROM flight_movements f
WHERE NOT EXISTS (SELECT 1 FROM airport_details_clean d WHERE d.aeropuerto = f.aeropuerto)
GROUP BY aeropuerto
UNION ALL
SELECT 'origen_destino' AS role, origen_destino AS code, COUNT(*) AS movements, CAST(SUM(pasajeros) AS BIGINT) AS pasajeros
FROM flight_movements f
WHERE NOT EXISTS (SELECT 1 FROM airport_details_clean d WHERE d.aeropuerto = f.origen_destino)
GROUP BY origen_destino
