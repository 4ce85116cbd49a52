SELECT * FROM airport_details_clean
