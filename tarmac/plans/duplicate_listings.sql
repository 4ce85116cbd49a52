SELECT fuel_type AS "fuelType", rating, renter_trips_taken AS "renterTripsTaken", review_count AS "reviewCount",
       location_city AS city, location_country AS country, location_latitude AS latitude, location_longitude AS longitude,
       location_state AS state, owner_id, rate_daily, vehicle_make AS make, vehicle_model AS model, vehicle_type AS type,
       vehicle_year AS year, COUNT(*) AS copies
FROM car_listings
GROUP BY ALL
HAVING COUNT(*) >= 2
