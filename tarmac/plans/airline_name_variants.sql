WITH spellings AS (
    SELECT aerolinea_nombre AS spelling, COUNT(*) AS movements,
           strip_accents(upper(trim(regexp_replace(aerolinea_nombre, '\s+', ' ', 'g')))) AS normalized_name
    FROM flight_movements
    WHERE aerolinea_nombre IS NOT NULL
    GROUP BY aerolinea_nombre
)
SELECT normalized_name, spelling, movements
FROM spellings
WHERE normalized_name IN (SELECT normalized_name FROM spellings GROUP BY normalized_name HAVING COUNT(*) >= 2)
