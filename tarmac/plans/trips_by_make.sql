SELECT make, COUNT(*) AS vehicles, CAST(SUM("renterTripsTaken") AS BIGINT) AS trips, AVG(rating) AS avg_rating
FROM car_rental_analytics
GROUP BY make
