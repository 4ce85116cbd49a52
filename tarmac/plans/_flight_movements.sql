-- Clean domestic movements: day-first dates, truncated passenger counts (bad or NULL -> 0).
SELECT
    CASE WHEN regexp_full_match(fecha, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(fecha, '%d/%m/%Y') AS DATE) END AS fecha,
    hora_utc AS "horaUTC",
    clase_de_vuelo,
    'Doméstico' AS clasificacion_vuelo,
    tipo_de_movimiento,
    aeropuerto,
    origen_destino,
    aerolinea_nombre,
    aeronave,
    COALESCE(
        CASE WHEN regexp_full_match(trim(pasajeros), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN
            TRY_CAST(TRY_CAST(
                regexp_extract(trim(pasajeros), '^([+-]?)', 1)
                || COALESCE(NULLIF(regexp_extract(trim(pasajeros), '^[+-]?([0-9]*)', 1), ''), '0')
            AS HUGEINT) AS INTEGER)
        END, 0) AS pasajeros,
    _extract
FROM raw_movements
WHERE clasificacion_vuelo IN ('Domestico', 'Doméstico')
