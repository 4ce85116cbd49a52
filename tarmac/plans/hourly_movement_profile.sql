SELECT CASE WHEN regexp_full_match("horaUTC", '[0-9]{1,2}:[0-9]{2}')
             AND CAST(split_part("horaUTC", ':', 1) AS INTEGER) <= 23
             AND CAST(split_part("horaUTC", ':', 2) AS INTEGER) <= 59
            THEN CAST(split_part("horaUTC", ':', 1) AS INTEGER) END AS hour,
       COUNT(*) AS movements, CAST(SUM(pasajeros) AS BIGINT) AS pasajeros
FROM flight_movements
GROUP BY hour
