SELECT * FROM vehicle_listings
