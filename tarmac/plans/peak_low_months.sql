WITH monthly AS (
    SELECT aeropuerto, CAST(month(fecha) AS INTEGER) AS mes, SUM(pasajeros) AS pasajeros
    FROM flight_movements
    WHERE year(fecha) = 2021 AND aeropuerto IS NOT NULL
    GROUP BY aeropuerto, mes
), totals AS (
    SELECT aeropuerto FROM monthly GROUP BY aeropuerto HAVING SUM(pasajeros) > 0
), grid AS (
    SELECT t.aeropuerto, t.mes, CAST(COALESCE(m.pasajeros, 0) AS BIGINT) AS pasajeros
    FROM (SELECT aeropuerto, CAST(unnest(generate_series(1, 12)) AS INTEGER) AS mes FROM totals) t
    LEFT JOIN monthly m ON m.aeropuerto = t.aeropuerto AND m.mes = t.mes
)
SELECT aeropuerto,
       CAST(arg_max(mes, pasajeros * 100 - mes) AS INTEGER) AS peak_mes, MAX(pasajeros) AS peak_pasajeros,
       CAST(arg_min(mes, pasajeros * 100 + mes) AS INTEGER) AS low_mes, MIN(pasajeros) AS low_pasajeros
FROM grid
GROUP BY aeropuerto
