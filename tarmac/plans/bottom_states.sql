SELECT state, CAST(SUM("renterTripsTaken") AS BIGINT) AS rent_number
FROM car_rental_analytics
GROUP BY state
ORDER BY rent_number ASC NULLS FIRST, state ASC NULLS FIRST
LIMIT 5
