SELECT type, COUNT(*) AS vehicles, AVG(rate_daily) AS avg_rate, MIN(rate_daily) AS min_rate, MAX(rate_daily) AS max_rate
FROM car_rental_analytics
GROUP BY type
