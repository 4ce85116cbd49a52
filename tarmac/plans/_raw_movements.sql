-- Both raw movement extracts aligned by header name, repeats kept; _extract names the source year.
SELECT fecha, hora_utc, clase_de_vuelo, clasificacion_vuelo, tipo_de_movimiento, aeropuerto, origen_destino,
       aerolinea_nombre, aeronave, pasajeros, calidad_dato, 2021 AS _extract
FROM movements_2021
UNION ALL
SELECT fecha, hora_utc, clase_de_vuelo, clasificacion_vuelo, tipo_de_movimiento, aeropuerto, origen_destino,
       aerolinea_nombre, aeronave, pasajeros, calidad_dato, 2022 AS _extract
FROM movements_2022
