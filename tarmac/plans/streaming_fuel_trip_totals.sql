SELECT "fuelType", CAST(SUM("renterTripsTaken") AS BIGINT) AS total_rent
FROM car_rental_analytics
WHERE "fuelType" IS NOT NULL AND "fuelType" <> ''
GROUP BY "fuelType"
ORDER BY total_rent DESC NULLS LAST, "fuelType" ASC
