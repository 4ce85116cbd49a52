SELECT f.fecha, f."horaUTC", s.aeropuerto AS aeropuerto_salida, s.ref AS ciudad_salida,
       a.aeropuerto AS aeropuerto_arribo, a.ref AS ciudad_arribo, f.pasajeros
FROM flight_movements f
JOIN airport_details_clean s ON f.aeropuerto = s.aeropuerto
JOIN airport_details_clean a ON f.origen_destino = a.aeropuerto
WHERE f.tipo_de_movimiento = 'Despegue'
  AND f.fecha BETWEEN DATE '2022-01-01' AND DATE '2022-06-30'
ORDER BY f.fecha DESC, f."horaUTC" DESC NULLS LAST
