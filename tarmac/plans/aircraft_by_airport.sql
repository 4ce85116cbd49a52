SELECT aeropuerto, aeronave, COUNT(*) AS movements
FROM flight_movements
WHERE aeronave IS NOT NULL AND aeronave <> '0'
GROUP BY aeropuerto, aeronave
