SELECT state, COUNT(*) AS vehicles, CAST(SUM("renterTripsTaken") AS BIGINT) AS trips
FROM vehicle_listings v
WHERE NOT EXISTS (SELECT 1 FROM state_georef_clean s WHERE s.state = v.state)
GROUP BY state
