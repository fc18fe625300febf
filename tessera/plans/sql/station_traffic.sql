WITH d AS (SELECT from_station_id AS station_id, count(*) AS num_departures FROM bike_trips GROUP BY 1),
a AS (SELECT to_station_id AS station_id, count(*) AS num_arrivals FROM bike_trips GROUP BY 1),
n AS (SELECT DISTINCT from_station_id AS station_id, from_station_name AS station_name FROM bike_trips)
SELECT n.station_id, n.station_name, d.num_departures, a.num_arrivals
FROM n JOIN d USING (station_id) JOIN a USING (station_id)
