WITH routes AS (
    SELECT aeropuerto AS origin, origen_destino AS destination, COUNT(*) AS departures, CAST(SUM(pasajeros) AS BIGINT) AS pasajeros
    FROM flight_movements
    WHERE tipo_de_movimiento = 'Despegue'
    GROUP BY aeropuerto, origen_destino
), cities AS (
    SELECT aeropuerto, MIN(ref) AS city FROM airport_details_clean GROUP BY aeropuerto
), top AS (
    SELECT * FROM routes
    WHERE origin IN (SELECT aeropuerto FROM airport_details_clean)
      AND destination IN (SELECT aeropuerto FROM airport_details_clean)
    ORDER BY pasajeros DESC, origin ASC, destination ASC
    LIMIT 10
)
SELECT t.origin, o.city AS origin_city, t.destination, d.city AS destination_city, t.departures, t.pasajeros
FROM top t
LEFT JOIN cities o ON o.aeropuerto = t.origin
LEFT JOIN cities d ON d.aeropuerto = t.destination
ORDER BY t.pasajeros DESC, t.origin, t.destination
