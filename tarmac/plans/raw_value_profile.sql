WITH cells AS (
    SELECT 'movements_2021' AS table_name, column_name, value
    FROM movements_2021 UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'movements_2022', column_name, value
    FROM movements_2022 UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'airport_details', column_name, value
    FROM airport_details UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'car_listings', column_name, value
    FROM car_listings UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'state_georef', column_name, value
    FROM state_georef UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, COUNT(*) AS "rows", COUNT(*) FILTER (WHERE value IS NULL) AS nulls,
       COUNT(*) FILTER (WHERE value = '') AS empties, COUNT(DISTINCT value) AS distinct_values
FROM cells
GROUP BY table_name, column_name
