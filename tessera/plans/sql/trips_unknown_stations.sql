WITH uses AS (
  SELECT from_station_id AS station_id, 1 AS dep, 0 AS arr, start_time FROM bike_trips
  UNION ALL
  SELECT to_station_id, 0, 1, start_time FROM bike_trips
)
SELECT station_id, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals, min(start_time) AS first_seen
FROM uses WHERE station_id NOT IN (SELECT id FROM bike_stations WHERE id IS NOT NULL)
GROUP BY station_id
