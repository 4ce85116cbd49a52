SELECT aeropuerto, CAST(month(fecha) AS INTEGER) AS mes,
       CAST(COALESCE(SUM(pasajeros) FILTER (WHERE year(fecha) = 2021), 0) AS BIGINT) AS pasajeros_2021,
       CAST(COALESCE(SUM(pasajeros) FILTER (WHERE year(fecha) = 2022), 0) AS BIGINT) AS pasajeros_2022,
       CASE WHEN COALESCE(SUM(pasajeros) FILTER (WHERE year(fecha) = 2021), 0) <> 0
            THEN CAST(COALESCE(SUM(pasajeros) FILTER (WHERE year(fecha) = 2022), 0) AS DOUBLE)
                 / CAST(SUM(pasajeros) FILTER (WHERE year(fecha) = 2021) AS DOUBLE) END AS growth
FROM flight_movements
WHERE aeropuerto IS NOT NULL AND year(fecha) IN (2021, 2022) AND month(fecha) BETWEEN 1 AND 6
GROUP BY aeropuerto, mes
