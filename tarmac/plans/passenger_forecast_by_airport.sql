WITH halves AS (
    SELECT aeropuerto,
           SUM(pasajeros) FILTER (WHERE year(fecha) = 2021 AND month(fecha) <= 6) AS h1_2021,
           SUM(pasajeros) FILTER (WHERE year(fecha) = 2022 AND month(fecha) <= 6) AS h1_2022
    FROM flight_movements
    WHERE aeropuerto IS NOT NULL
    GROUP BY aeropuerto
    HAVING h1_2021 > 0 AND h1_2022 > 0
), monthly AS (
    SELECT aeropuerto, CAST(month(fecha) AS INTEGER) AS mes, SUM(pasajeros) AS pasajeros
    FROM flight_movements
    WHERE aeropuerto IS NOT NULL AND year(fecha) = 2021 AND month(fecha) >= 7
    GROUP BY aeropuerto, mes
)
SELECT h.aeropuerto, 2022 AS anho, h.mes,
       CAST(COALESCE(m.pasajeros, 0) AS DOUBLE) * (CAST(h.h1_2022 AS DOUBLE) / CAST(h.h1_2021 AS DOUBLE)) AS forecast
FROM (SELECT *, CAST(unnest(generate_series(7, 12)) AS INTEGER) AS mes FROM halves) h
LEFT JOIN monthly m ON m.aeropuerto = h.aeropuerto AND m.mes = h.mes
