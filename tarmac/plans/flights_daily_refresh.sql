SELECT 'flight_movements' AS table_name, COUNT(*) AS "rows" FROM flight_movements
UNION ALL
SELECT 'airport_details', COUNT(*) FROM airport_details_clean
