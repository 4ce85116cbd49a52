SELECT 'movements_2021' AS source, COUNT(*) AS "rows" FROM movements_2021
UNION ALL SELECT 'movements_2022', COUNT(*) FROM movements_2022
UNION ALL SELECT 'airport_details', COUNT(*) FROM airport_details
UNION ALL SELECT 'car_listings', COUNT(*) FROM car_listings
UNION ALL SELECT 'state_georef', COUNT(*) FROM state_georef
