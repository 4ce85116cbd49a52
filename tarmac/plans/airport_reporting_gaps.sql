WITH days AS (
    SELECT DISTINCT aeropuerto, CAST(try_strptime(fecha, '%d/%m/%Y') AS DATE) AS day
    FROM raw_movements
    WHERE aeropuerto IS NOT NULL AND regexp_full_match(fecha, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
      AND try_strptime(fecha, '%d/%m/%Y') IS NOT NULL
), followed AS (
    SELECT aeropuerto, day, lead(day) OVER (PARTITION BY aeropuerto ORDER BY day) AS next_day FROM days
)
SELECT aeropuerto, day + 1 AS gap_start, next_day - 1 AS gap_end, CAST(next_day - day - 1 AS BIGINT) AS days
FROM followed
WHERE next_day - day > 1
