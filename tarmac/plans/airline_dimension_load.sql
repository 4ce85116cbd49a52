WITH spellings AS (
    SELECT aerolinea_nombre AS spelling, COUNT(*) AS movements, CAST(SUM(pasajeros) AS BIGINT) AS pasajeros,
           regexp_replace(strip_accents(upper(regexp_replace(aerolinea_nombre, '\([^)]*\)', '', 'g'))), '[^\p{L}\p{Nd}]', '', 'g') AS folded
    FROM flight_movements
    WHERE trim(aerolinea_nombre, E' \t\n\r') <> '' AND aerolinea_nombre <> '0'
    GROUP BY aerolinea_nombre
)
SELECT spelling,
       first_value(spelling) OVER (
           PARTITION BY folded, CASE WHEN folded = '' THEN spelling END ORDER BY movements DESC, spelling
       ) AS airline,
       movements, pasajeros
FROM spellings
