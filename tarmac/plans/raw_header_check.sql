WITH required(table_name, column_name) AS (
    VALUES
        ('movements_2021', 'fecha'),
        ('movements_2021', 'hora_utc'),
        ('movements_2021', 'clase_de_vuelo'),
        ('movements_2021', 'clasificacion_vuelo'),
        ('movements_2021', 'tipo_de_movimiento'),
        ('movements_2021', 'aeropuerto'),
        ('movements_2021', 'origen_destino'),
        ('movements_2021', 'aerolinea_nombre'),
        ('movements_2021', 'aeronave'),
        ('movements_2021', 'pasajeros'),
        ('movements_2021', 'calidad_dato'),
        ('movements_2022', 'fecha'),
        ('movements_2022', 'hora_utc'),
        ('movements_2022', 'clase_de_vuelo'),
        ('movements_2022', 'clasificacion_vuelo'),
        ('movements_2022', 'tipo_de_movimiento'),
        ('movements_2022', 'aeropuerto'),
        ('movements_2022', 'origen_destino'),
        ('movements_2022', 'aerolinea_nombre'),
        ('movements_2022', 'aeronave'),
        ('movements_2022', 'pasajeros'),
        ('movements_2022', 'calidad_dato'),
        ('airport_details', 'local'),
        ('airport_details', 'oaci'),
        ('airport_details', 'ref'),
        ('airport_details', 'provincia'),
        ('airport_details', 'elev'),
        ('airport_details', 'distancia_ref'),
        ('airport_details', 'inhab'),
        ('airport_details', 'fir'),
        ('car_listings', 'fuel_type'),
        ('car_listings', 'rating'),
        ('car_listings', 'renter_trips_taken'),
        ('car_listings', 'review_count'),
        ('car_listings', 'location_city'),
        ('car_listings', 'location_country'),
        ('car_listings', 'location_latitude'),
        ('car_listings', 'location_longitude'),
        ('car_listings', 'location_state'),
        ('car_listings', 'owner_id'),
        ('car_listings', 'rate_daily'),
        ('car_listings', 'vehicle_make'),
        ('car_listings', 'vehicle_model'),
        ('car_listings', 'vehicle_type'),
        ('car_listings', 'vehicle_year'),
        ('state_georef', 'geo_point'),
        ('state_georef', 'geo_shape'),
        ('state_georef', 'ref_year'),
        ('state_georef', 'official_code_state'),
        ('state_georef', 'official_name_state'),
        ('state_georef', 'iso_3166_3_area_code'),
        ('state_georef', 'area_type'),
        ('state_georef', 'usps_state_code'),
        ('state_georef', 'state_fips_code'),
        ('state_georef', 'state_gnis_code')
)
SELECT r.table_name, r.column_name,
       EXISTS (SELECT 1 FROM information_schema.columns c
               WHERE c.table_name = r.table_name AND c.column_name = r.column_name) AS present
FROM required r
