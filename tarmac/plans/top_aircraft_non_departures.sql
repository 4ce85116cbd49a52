SELECT f.aeronave, COUNT(*) AS "count"
FROM flight_movements f
JOIN airport_details_clean d ON f.aeropuerto = d.aeropuerto
WHERE f.fecha BETWEEN DATE '2021-01-01' AND DATE '2022-06-30'
  AND f.aeronave IS NOT NULL AND f.aeronave <> '0'
  AND f.tipo_de_movimiento <> 'Despegue'
  AND d.provincia IN ('BUENOS AIRES', 'CIUDAD AUTONOMA DE BUENOS AIRES')
GROUP BY f.aeronave
ORDER BY "count" DESC, f.aeronave ASC
LIMIT 10
