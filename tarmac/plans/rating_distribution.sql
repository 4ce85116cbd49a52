SELECT rating, COUNT(*) AS vehicles, CAST(SUM("renterTripsTaken") AS BIGINT) AS trips
FROM car_rental_analytics
GROUP BY rating
