-- Rated vehicles outside Texas joined to their state's attributes, fuel type lower-cased.
SELECT v.state, lower(v."fuelType") AS "fuelType", v.rating, v."renterTripsTaken", v."reviewCount", v.city, v.country,
       v.latitude, v.longitude, v.owner_id, v.rate_daily, v.make, v.model, v.type, v.year,
       s.geo_point, s.geo_shape, s.georef_year, s."OCS", s."ONS", s.iso_3166_3_ac, s."FIPS", s."GNIS"
FROM vehicle_listings v
JOIN state_georef_clean s ON v.state = s.state
WHERE v.rating IS NOT NULL AND v.state <> 'TX'
