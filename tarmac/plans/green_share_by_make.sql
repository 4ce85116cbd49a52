SELECT make, COUNT(*) AS vehicles,
       COUNT(*) FILTER (WHERE "fuelType" IN ('hybrid', 'electric')) AS green_vehicles,
       COUNT(*) FILTER (WHERE "fuelType" IN ('hybrid', 'electric')) / CAST(COUNT(*) AS DOUBLE) AS green_vehicle_share,
       CAST(SUM("renterTripsTaken") AS BIGINT) AS trips,
       CAST(COALESCE(SUM("renterTripsTaken") FILTER (WHERE "fuelType" IN ('hybrid', 'electric')), 0) AS BIGINT) AS green_trips,
       CASE WHEN SUM("renterTripsTaken") <> 0
            THEN COALESCE(SUM("renterTripsTaken") FILTER (WHERE "fuelType" IN ('hybrid', 'electric')), 0)
                 / CAST(SUM("renterTripsTaken") AS DOUBLE) END AS green_trip_share
FROM car_rental_analytics
GROUP BY make
