WITH tagged AS (
    SELECT 'movements_2021' AS source, * FROM movements_2021
    UNION ALL BY NAME
    SELECT 'movements_2022' AS source, * FROM movements_2022
), reasons AS (
    SELECT *, clasificacion_vuelo IN ('Domestico', 'Doméstico') AS kept FROM tagged
)
SELECT source, 'not_domestic' AS reason, fecha, hora_utc, clase_de_vuelo, clasificacion_vuelo, tipo_de_movimiento,
       aeropuerto, origen_destino, aerolinea_nombre, aeronave, pasajeros, calidad_dato
FROM reasons WHERE kept IS NOT TRUE
UNION ALL
SELECT source, 'bad_date', fecha, hora_utc, clase_de_vuelo, clasificacion_vuelo, tipo_de_movimiento,
       aeropuerto, origen_destino, aerolinea_nombre, aeronave, pasajeros, calidad_dato
FROM reasons
WHERE kept AND fecha IS NOT NULL
  AND NOT (regexp_full_match(fecha, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(fecha, '%d/%m/%Y') IS NOT NULL)
UNION ALL
SELECT source, 'bad_passengers', fecha, hora_utc, clase_de_vuelo, clasificacion_vuelo, tipo_de_movimiento,
       aeropuerto, origen_destino, aerolinea_nombre, aeronave, pasajeros, calidad_dato
FROM reasons
WHERE kept AND pasajeros IS NOT NULL
  AND (CASE WHEN regexp_full_match(trim(pasajeros), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN
            TRY_CAST(TRY_CAST(regexp_extract(trim(pasajeros), '^([+-]?)', 1)
                || COALESCE(NULLIF(regexp_extract(trim(pasajeros), '^[+-]?([0-9]*)', 1), ''), '0') AS HUGEINT) AS INTEGER)
       END) IS NULL
