WITH training AS (
    SELECT make, model, "fuelType" FROM car_rental_analytics
    WHERE "fuelType" IN ('gasoline', 'electric', 'hybrid', 'diesel')
), by_model AS (
    SELECT make, model, "fuelType", ROW_NUMBER() OVER (PARTITION BY make, model ORDER BY COUNT(*) DESC, "fuelType") AS r
    FROM training GROUP BY make, model, "fuelType"
), by_make AS (
    SELECT make, "fuelType", ROW_NUMBER() OVER (PARTITION BY make ORDER BY COUNT(*) DESC, "fuelType") AS r
    FROM training GROUP BY make, "fuelType"
)
SELECT c.owner_id, c.make, c.model, c.year, c.state, COALESCE(m."fuelType", k."fuelType") AS predicted_fuel
FROM car_rental_analytics c
LEFT JOIN by_model m ON m.make = c.make AND m.model = c.model AND m.r = 1
LEFT JOIN by_make k ON k.make = c.make AND k.r = 1
WHERE c."fuelType" IS NULL OR c."fuelType" = ''
