WITH per_route AS (
    SELECT aerolinea_nombre, aeropuerto AS origin, origen_destino AS destination, CAST(SUM(pasajeros) AS BIGINT) AS pasajeros
    FROM flight_movements
    WHERE tipo_de_movimiento = 'Despegue'
    GROUP BY aerolinea_nombre, aeropuerto, origen_destino
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY aerolinea_nombre
                                 ORDER BY pasajeros DESC, origin ASC NULLS FIRST, destination ASC NULLS FIRST) AS r
    FROM per_route
)
SELECT aerolinea_nombre, COUNT(*) AS routes, CAST(SUM(pasajeros) AS BIGINT) AS pasajeros,
       MAX(origin) FILTER (WHERE r = 1) AS top_origin,
       MAX(destination) FILTER (WHERE r = 1) AS top_destination,
       MAX(pasajeros) FILTER (WHERE r = 1) AS top_route_pasajeros,
       CASE WHEN SUM(pasajeros) <> 0 THEN MAX(pasajeros) FILTER (WHERE r = 1) / CAST(SUM(pasajeros) AS DOUBLE) END AS top_route_share
FROM ranked
GROUP BY aerolinea_nombre
