SELECT 'car_rental_analytics' AS table_name, COUNT(*) AS "rows" FROM car_rental_analytics
