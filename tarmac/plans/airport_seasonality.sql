WITH ranked AS (
    SELECT aeropuerto
    FROM flight_movements
    WHERE aeropuerto IS NOT NULL AND aeropuerto NOT IN ('AER', 'EZE')
    GROUP BY aeropuerto
    ORDER BY SUM(pasajeros) DESC, aeropuerto ASC
    LIMIT 9
)
SELECT f.aeropuerto, d.ref AS ciudad, CAST(year(f.fecha) AS INTEGER) AS anho, CAST(month(f.fecha) AS INTEGER) AS mes,
       CAST(SUM(f.pasajeros) AS BIGINT) AS pasajeros
FROM flight_movements f
JOIN airport_details_clean d ON f.aeropuerto = d.aeropuerto
WHERE f.aeropuerto IN (SELECT aeropuerto FROM ranked)
GROUP BY f.aeropuerto, d.ref, anho, mes
ORDER BY f.aeropuerto ASC NULLS FIRST, anho ASC NULLS FIRST, mes ASC NULLS FIRST
