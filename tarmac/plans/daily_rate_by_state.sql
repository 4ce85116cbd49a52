SELECT state, COUNT(*) AS vehicles, AVG(rate_daily) AS avg_rate, AVG(rating) AS avg_rating
FROM car_rental_analytics
GROUP BY state
