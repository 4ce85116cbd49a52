WITH tagged AS (
    SELECT 'movements_2021' AS source, fecha, pasajeros, clasificacion_vuelo IN ('Domestico', 'Doméstico') IS TRUE AS kept
    FROM movements_2021
    UNION ALL
    SELECT 'movements_2022', fecha, pasajeros, clasificacion_vuelo IN ('Domestico', 'Doméstico') IS TRUE
    FROM movements_2022
)
SELECT source, COUNT(*) AS raw_rows,
       COUNT(*) FILTER (WHERE kept) AS kept_rows,
       COUNT(*) FILTER (WHERE NOT kept) AS not_domestic,
       COUNT(*) FILTER (WHERE kept AND fecha IS NOT NULL
                        AND NOT (regexp_full_match(fecha, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(fecha, '%d/%m/%Y') IS NOT NULL)) AS bad_date,
       COUNT(*) FILTER (WHERE kept AND pasajeros IS NOT NULL
                        AND (CASE WHEN regexp_full_match(trim(pasajeros), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN
                                 TRY_CAST(TRY_CAST(regexp_extract(trim(pasajeros), '^([+-]?)', 1)
                                     || COALESCE(NULLIF(regexp_extract(trim(pasajeros), '^[+-]?([0-9]*)', 1), ''), '0') AS HUGEINT) AS INTEGER)
                             END) IS NULL) AS bad_passengers
FROM tagged
GROUP BY source
