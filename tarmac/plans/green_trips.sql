SELECT CAST(SUM("renterTripsTaken") AS BIGINT) AS rent_count
FROM car_rental_analytics
WHERE "fuelType" IN ('hybrid', 'electric') AND rating >= 4
