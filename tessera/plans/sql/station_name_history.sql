WITH uses AS (
  SELECT from_station_id AS station_id, from_station_name AS name, start_time AS used_at FROM bike_trips
  UNION ALL
  SELECT to_station_id, to_station_name, end_time FROM bike_trips
), per AS (
  SELECT station_id, name, min(used_at) AS first_used, max(used_at) AS last_used, count(*) AS trips FROM uses GROUP BY 1, 2
)
SELECT * FROM per WHERE station_id IN (SELECT station_id FROM per GROUP BY station_id HAVING count(*) >= 2)
