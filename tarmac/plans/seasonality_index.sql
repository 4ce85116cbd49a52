WITH monthly AS (
    SELECT aeropuerto, CAST(month(fecha) AS INTEGER) AS mes, SUM(pasajeros) AS pasajeros
    FROM flight_movements
    WHERE year(fecha) = 2021 AND aeropuerto IS NOT NULL
    GROUP BY aeropuerto, mes
), totals AS (
    SELECT aeropuerto, SUM(pasajeros) AS total FROM monthly GROUP BY aeropuerto HAVING SUM(pasajeros) > 0
), grid AS (
    SELECT aeropuerto, total, CAST(unnest(generate_series(1, 12)) AS INTEGER) AS mes FROM totals
)
SELECT g.aeropuerto, g.mes, CAST(COALESCE(m.pasajeros, 0) AS BIGINT) AS pasajeros,
       CAST(COALESCE(m.pasajeros, 0) AS DOUBLE) / (CAST(g.total AS DOUBLE) / 12.0) AS seasonal_index
FROM grid g
LEFT JOIN monthly m ON m.aeropuerto = g.aeropuerto AND m.mes = g.mes
