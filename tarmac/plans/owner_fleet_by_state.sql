WITH per_owner_state AS (
    SELECT state, owner_id, COUNT(*) AS vehicles, SUM("renterTripsTaken") AS trips
    FROM car_rental_analytics
    GROUP BY state, owner_id
), fleet_size AS (
    SELECT owner_id, SUM(vehicles) AS fleet_size FROM per_owner_state WHERE owner_id IS NOT NULL GROUP BY owner_id
), flagged AS (
    SELECT p.*, COALESCE(f.fleet_size >= 10, FALSE) AS fleet
    FROM per_owner_state p LEFT JOIN fleet_size f ON f.owner_id = p.owner_id
)
SELECT state, COUNT(owner_id) AS owners, COUNT(*) FILTER (WHERE fleet) AS fleet_owners,
       CAST(SUM(vehicles) AS BIGINT) AS vehicles,
       CAST(COALESCE(SUM(vehicles) FILTER (WHERE fleet), 0) AS BIGINT) AS fleet_vehicles,
       CAST(SUM(trips) AS BIGINT) AS trips,
       CAST(COALESCE(SUM(trips) FILTER (WHERE fleet), 0) AS BIGINT) AS fleet_trips,
       CASE WHEN SUM(trips) <> 0 THEN COALESCE(SUM(trips) FILTER (WHERE fleet), 0) / CAST(SUM(trips) AS DOUBLE) END AS fleet_trip_share
FROM flagged
GROUP BY state
