SELECT * FROM state_georef_clean
