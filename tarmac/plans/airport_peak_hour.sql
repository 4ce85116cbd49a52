WITH per_hour AS (
    SELECT aeropuerto, CAST(split_part("horaUTC", ':', 1) AS INTEGER) AS hour, COUNT(*) AS movements
    FROM flight_movements
    WHERE regexp_full_match("horaUTC", '[0-9]{1,2}:[0-9]{2}')
      AND CAST(split_part("horaUTC", ':', 1) AS INTEGER) <= 23
      AND CAST(split_part("horaUTC", ':', 2) AS INTEGER) <= 59
    GROUP BY aeropuerto, hour
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY aeropuerto ORDER BY movements DESC, hour ASC) AS r,
           SUM(movements) OVER (PARTITION BY aeropuerto) AS timed_movements
    FROM per_hour
)
SELECT aeropuerto, hour AS peak_hour, movements AS peak_movements, CAST(timed_movements AS BIGINT) AS timed_movements,
       movements / CAST(timed_movements AS DOUBLE) AS peak_share
FROM ranked
WHERE r = 1
