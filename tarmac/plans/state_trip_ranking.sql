WITH totals AS (
    SELECT state, "ONS" AS ons, COUNT(*) AS vehicles, CAST(SUM("renterTripsTaken") AS BIGINT) AS trips
    FROM car_rental_analytics
    GROUP BY state, "ONS"
)
SELECT state, ons, vehicles, trips,
       CASE WHEN trips IS NOT NULL THEN CAST(1 + (SELECT COUNT(*) FROM totals o WHERE o.trips > t.trips) AS INTEGER) END AS trip_rank
FROM totals t
