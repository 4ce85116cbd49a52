SELECT * FROM car_rental_analytics
