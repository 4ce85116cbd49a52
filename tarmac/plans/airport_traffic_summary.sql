SELECT d.aeropuerto, d.ref, d.provincia,
       CAST(COALESCE(t.movements, 0) AS BIGINT) AS movements, CAST(COALESCE(t.pasajeros, 0) AS BIGINT) AS pasajeros
FROM airport_details_clean d
LEFT JOIN (
    SELECT aeropuerto, COUNT(*) AS movements, SUM(pasajeros) AS pasajeros FROM flight_movements GROUP BY aeropuerto
) t ON t.aeropuerto = d.aeropuerto
