SELECT year, CAST(SUM("renterTripsTaken") AS BIGINT) AS rent_per_year
FROM car_rental_analytics
WHERE year >= 2010
GROUP BY year
ORDER BY year
