SELECT owner_id, COUNT(*) AS vehicles, CAST(SUM("renterTripsTaken") AS BIGINT) AS trips, COUNT(DISTINCT state) AS states
FROM car_rental_analytics
GROUP BY owner_id
