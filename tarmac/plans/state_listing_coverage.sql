SELECT s.state, s."ONS" AS ons, CAST(COALESCE(t.vehicles, 0) AS BIGINT) AS vehicles, CAST(COALESCE(t.trips, 0) AS BIGINT) AS trips
FROM state_georef_clean s
LEFT JOIN (
    SELECT state, COUNT(*) AS vehicles, SUM("renterTripsTaken") AS trips FROM car_rental_analytics GROUP BY state
) t ON t.state = s.state
