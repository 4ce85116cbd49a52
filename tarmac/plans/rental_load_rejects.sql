WITH rated AS (
    SELECT *,
           TRY_CAST(CASE WHEN regexp_full_match(trim(rating), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                         THEN round(TRY_CAST(trim(rating) AS DECIMAL(38, 18)), 0) END AS INTEGER) AS clean_rating,
           location_state IN (SELECT state FROM state_georef_clean WHERE state IS NOT NULL) AS known_state
    FROM car_listings
)
SELECT CASE WHEN known_state IS NOT TRUE THEN 'unknown_state'
            WHEN clean_rating IS NULL THEN 'unrated'
            WHEN location_state = 'TX' THEN 'excluded_state' END AS reason,
       fuel_type AS "fuelType", rating, renter_trips_taken AS "renterTripsTaken", review_count AS "reviewCount",
       location_city AS city, location_country AS country, location_latitude AS latitude,
       location_longitude AS longitude, location_state AS state, owner_id, rate_daily,
       vehicle_make AS make, vehicle_model AS model, vehicle_type AS type, vehicle_year AS year
FROM rated
WHERE known_state IS NOT TRUE OR clean_rating IS NULL OR location_state = 'TX'
