WITH numbers AS (
    SELECT aeropuerto, TRY_CAST(trim(latitud) AS DOUBLE) AS lat, TRY_CAST(trim(longitud) AS DOUBLE) AS lon
    FROM airport_details_clean
), spots AS (
    SELECT aeropuerto, radians(lat) AS lat, radians(lon) AS lon
    FROM numbers
    WHERE lat IS NOT NULL AND lon IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY aeropuerto ORDER BY lat, lon) = 1
)
SELECT aerolinea_nombre, COUNT(*) AS departures, COUNT(a.lat + b.lat) AS located_departures,
       COALESCE(SUM(pasajeros * 6371 * 2 * asin(sqrt(
           pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))), 0.0) AS passenger_km
FROM flight_movements f
LEFT JOIN spots a ON a.aeropuerto = f.aeropuerto
LEFT JOIN spots b ON b.aeropuerto = f.origen_destino
WHERE tipo_de_movimiento = 'Despegue'
GROUP BY aerolinea_nombre
