-- Listings renamed and typed: rating rounded half away from zero, counts truncated, text unchanged.
SELECT
    fuel_type AS "fuelType",
    TRY_CAST(CASE WHEN regexp_full_match(trim(rating), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                  THEN round(TRY_CAST(trim(rating) AS DECIMAL(38, 18)), 0) END AS INTEGER) AS rating,
    CASE WHEN regexp_full_match(trim(renter_trips_taken), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(TRY_CAST(regexp_extract(trim(renter_trips_taken), '^([+-]?)', 1) || COALESCE(NULLIF(regexp_extract(trim(renter_trips_taken), '^[+-]?([0-9]*)', 1), ''), '0') AS HUGEINT) AS INTEGER) END AS "renterTripsTaken",
    CASE WHEN regexp_full_match(trim(review_count), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(TRY_CAST(regexp_extract(trim(review_count), '^([+-]?)', 1) || COALESCE(NULLIF(regexp_extract(trim(review_count), '^[+-]?([0-9]*)', 1), ''), '0') AS HUGEINT) AS INTEGER) END AS "reviewCount",
    location_city AS city,
    location_country AS country,
    CASE WHEN regexp_full_match(trim(location_latitude), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(location_latitude) AS FLOAT) END AS latitude,
    CASE WHEN regexp_full_match(trim(location_longitude), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(location_longitude) AS FLOAT) END AS longitude,
    location_state AS state,
    CASE WHEN regexp_full_match(trim(owner_id), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(TRY_CAST(regexp_extract(trim(owner_id), '^([+-]?)', 1) || COALESCE(NULLIF(regexp_extract(trim(owner_id), '^[+-]?([0-9]*)', 1), ''), '0') AS HUGEINT) AS INTEGER) END AS owner_id,
    CASE WHEN regexp_full_match(trim(rate_daily), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(TRY_CAST(regexp_extract(trim(rate_daily), '^([+-]?)', 1) || COALESCE(NULLIF(regexp_extract(trim(rate_daily), '^[+-]?([0-9]*)', 1), ''), '0') AS HUGEINT) AS INTEGER) END AS rate_daily,
    vehicle_make AS make,
    vehicle_model AS model,
    vehicle_type AS type,
    CASE WHEN regexp_full_match(trim(vehicle_year), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(TRY_CAST(regexp_extract(trim(vehicle_year), '^([+-]?)', 1) || COALESCE(NULLIF(regexp_extract(trim(vehicle_year), '^[+-]?([0-9]*)', 1), ''), '0') AS HUGEINT) AS INTEGER) END AS year
FROM car_listings
