SELECT city, CAST(SUM("renterTripsTaken") AS BIGINT) AS ecologic_vehicles
FROM car_rental_analytics
WHERE "fuelType" IN ('hybrid', 'electric')
GROUP BY city
ORDER BY ecologic_vehicles DESC NULLS LAST, city ASC NULLS FIRST
LIMIT 5
