-- Airport dimension: local/oaci renamed, elev and distancia_ref as float (distance NULL -> 0).
SELECT
    "local" AS aeropuerto, oaci AS oac, iata, tipo, denominacion, coordenadas, latitud, longitud,
    CASE WHEN regexp_full_match(trim(elev), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(elev) AS FLOAT) END AS elev,
    uom_elev, ref,
    CAST(COALESCE(CASE WHEN regexp_full_match(trim(distancia_ref), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                       THEN TRY_CAST(trim(distancia_ref) AS FLOAT) END, 0) AS FLOAT) AS distancia_ref,
    direccion_ref, condicion, control, region, uso, trafico, sna, concesionado, provincia
FROM airport_details
