SELECT "fuelType" AS fueltype, AVG("reviewCount") AS avg_reviews
FROM car_rental_analytics
GROUP BY "fuelType"
