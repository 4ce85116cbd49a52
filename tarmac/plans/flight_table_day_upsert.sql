WITH older AS (
    SELECT * FROM flight_movements WHERE _extract = 2021
), newer AS (
    SELECT * FROM flight_movements WHERE _extract = 2022
)
SELECT * EXCLUDE (_extract) FROM older
WHERE NOT EXISTS (SELECT 1 FROM newer WHERE newer.fecha IS NOT DISTINCT FROM older.fecha)
UNION ALL
SELECT * EXCLUDE (_extract) FROM newer
