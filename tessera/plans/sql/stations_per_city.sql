SELECT city, count(city) AS station_count FROM bike_stations GROUP BY city
