WITH sums AS (
    SELECT state,
           CAST(COALESCE(SUM("renterTripsTaken") FILTER (WHERE "fuelType" = 'gasoline'), 0) AS BIGINT) AS gasoline_trips,
           CAST(COALESCE(SUM("renterTripsTaken") FILTER (WHERE "fuelType" = 'electric'), 0) AS BIGINT) AS electric_trips,
           CAST(COALESCE(SUM("renterTripsTaken") FILTER (WHERE "fuelType" = 'hybrid'), 0) AS BIGINT) AS hybrid_trips,
           CAST(COALESCE(SUM("renterTripsTaken") FILTER (WHERE "fuelType" = 'diesel'), 0) AS BIGINT) AS diesel_trips,
           CAST(COALESCE(SUM("renterTripsTaken") FILTER (
               WHERE "fuelType" IS NULL OR "fuelType" NOT IN ('gasoline', 'electric', 'hybrid', 'diesel')), 0) AS BIGINT) AS other_trips
    FROM car_rental_analytics
    GROUP BY state
)
SELECT *,
       CASE WHEN gasoline_trips + electric_trips + hybrid_trips + diesel_trips + other_trips <> 0
            THEN CAST(electric_trips + hybrid_trips AS DOUBLE)
                 / (gasoline_trips + electric_trips + hybrid_trips + diesel_trips + other_trips) END AS green_share
FROM sums
