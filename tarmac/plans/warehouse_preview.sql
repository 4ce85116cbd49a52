SELECT * EXCLUDE (_extract)
FROM flight_movements
ORDER BY fecha NULLS FIRST, "horaUTC" NULLS FIRST, clase_de_vuelo NULLS FIRST, clasificacion_vuelo NULLS FIRST,
         tipo_de_movimiento NULLS FIRST, aeropuerto NULLS FIRST, origen_destino NULLS FIRST,
         aerolinea_nombre NULLS FIRST, aeronave NULLS FIRST, pasajeros NULLS FIRST
LIMIT 5
