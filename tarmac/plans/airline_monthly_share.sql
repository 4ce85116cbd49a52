WITH monthly AS (
    SELECT CAST(year(fecha) AS INTEGER) AS anho, CAST(month(fecha) AS INTEGER) AS mes, aerolinea_nombre,
           CAST(SUM(pasajeros) AS BIGINT) AS pasajeros
    FROM flight_movements
    WHERE fecha IS NOT NULL
    GROUP BY anho, mes, aerolinea_nombre
)
SELECT anho, mes, aerolinea_nombre, pasajeros,
       CASE WHEN SUM(pasajeros) OVER (PARTITION BY anho, mes) <> 0
            THEN pasajeros / CAST(SUM(pasajeros) OVER (PARTITION BY anho, mes) AS DOUBLE) END AS share
FROM monthly
