WITH a_left AS (
    SELECT CAST(SUM(pasajeros) AS BIGINT) AS v FROM flight_movements
    WHERE fecha BETWEEN DATE '2021-01-01' AND DATE '2022-06-30' AND aerolinea_nombre = 'AEROLINEAS ARGENTINAS SA'
), top AS (
    SELECT aerolinea_nombre AS aerolinea, CAST(SUM(pasajeros) AS BIGINT) AS pasajeros
    FROM flight_movements WHERE fecha BETWEEN DATE '2021-01-01' AND DATE '2022-06-30'
    GROUP BY aerolinea_nombre ORDER BY pasajeros DESC, aerolinea ASC NULLS FIRST LIMIT 10
), a_right AS (
    SELECT MAX(pasajeros) AS v FROM top WHERE aerolinea = 'AEROLINEAS ARGENTINAS SA'
), g_left AS (
    SELECT CAST(SUM("renterTripsTaken") AS BIGINT) AS v FROM car_rental_analytics
    WHERE "fuelType" IN ('hybrid', 'electric') AND rating >= 4
), g_right AS (
    SELECT CAST(COALESCE(SUM("renterTripsTaken"), 0) AS BIGINT) AS v FROM car_rental_analytics
    WHERE "fuelType" IN ('hybrid', 'electric')
)
SELECT 'airline_in_top_airlines' AS check_name, a_left.v AS left_value, a_right.v AS right_value,
       COALESCE(a_left.v IS NOT NULL AND a_right.v IS NOT NULL AND a_left.v = a_right.v, FALSE) AS holds
FROM a_left, a_right
UNION ALL
SELECT 'green_within_fuel_totals', g_left.v, g_right.v, COALESCE(g_left.v, 0) <= g_right.v
FROM g_left, g_right
