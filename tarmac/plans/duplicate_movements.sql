SELECT fecha, hora_utc, clase_de_vuelo, clasificacion_vuelo, tipo_de_movimiento, aeropuerto, origen_destino,
       aerolinea_nombre, aeronave, pasajeros, calidad_dato, COUNT(*) AS copies
FROM raw_movements
GROUP BY fecha, hora_utc, clase_de_vuelo, clasificacion_vuelo, tipo_de_movimiento, aeropuerto, origen_destino,
         aerolinea_nombre, aeronave, pasajeros, calidad_dato
HAVING COUNT(*) >= 2
