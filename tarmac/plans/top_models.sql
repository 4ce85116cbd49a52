SELECT model, make, CAST(SUM("renterTripsTaken") AS BIGINT) AS rent_count
FROM car_rental_analytics
GROUP BY model, make
ORDER BY rent_count DESC NULLS LAST, model ASC NULLS FIRST, make ASC NULLS FIRST
LIMIT 10
