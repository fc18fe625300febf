SELECT 'bike_trips' AS table_name, 'key' AS rule, 'trip_id' AS column_name, count(trip_id) - count(DISTINCT trip_id) AS violations FROM bike_trips
UNION ALL SELECT 'bike_trips', 'not_null', 'trip_id', count(*) FILTER (WHERE trip_id IS NULL) FROM bike_trips
UNION ALL SELECT 'bike_trips', 'not_null', 'start_time', count(*) FILTER (WHERE start_time IS NULL) FROM bike_trips
UNION ALL SELECT 'bike_trips', 'not_null', 'end_time', count(*) FILTER (WHERE end_time IS NULL) FROM bike_trips
UNION ALL SELECT 'bike_trips', 'not_null', 'bikeid', count(*) FILTER (WHERE bikeid IS NULL) FROM bike_trips
UNION ALL SELECT 'bike_trips', 'not_null', 'tripduration', count(*) FILTER (WHERE tripduration IS NULL) FROM bike_trips
UNION ALL SELECT 'bike_trips', 'not_null', 'from_station_id', count(*) FILTER (WHERE from_station_id IS NULL) FROM bike_trips
UNION ALL SELECT 'bike_trips', 'not_null', 'from_station_name', count(*) FILTER (WHERE from_station_name IS NULL) FROM bike_trips
UNION ALL SELECT 'bike_trips', 'not_null', 'to_station_id', count(*) FILTER (WHERE to_station_id IS NULL) FROM bike_trips
UNION ALL SELECT 'bike_trips', 'not_null', 'to_station_name', count(*) FILTER (WHERE to_station_name IS NULL) FROM bike_trips
UNION ALL SELECT 'bike_trips', 'max_length', 'from_station_name', count(*) FILTER (WHERE length(from_station_name) > 100) FROM bike_trips
UNION ALL SELECT 'bike_trips', 'max_length', 'to_station_name', count(*) FILTER (WHERE length(to_station_name) > 100) FROM bike_trips
UNION ALL SELECT 'bike_trips', 'max_length', 'usertype', count(*) FILTER (WHERE length(usertype) > 20) FROM bike_trips
UNION ALL SELECT 'bike_trips', 'max_length', 'gender', count(*) FILTER (WHERE length(gender) > 6) FROM bike_trips
UNION ALL SELECT 'bike_stations', 'key', 'id', count(id) - count(DISTINCT id) FROM bike_stations
UNION ALL SELECT 'bike_stations', 'not_null', 'id', count(*) FILTER (WHERE id IS NULL) FROM bike_stations
UNION ALL SELECT 'bike_stations', 'not_null', 'name', count(*) FILTER (WHERE name IS NULL) FROM bike_stations
UNION ALL SELECT 'bike_stations', 'not_null', 'city', count(*) FILTER (WHERE city IS NULL) FROM bike_stations
UNION ALL SELECT 'bike_stations', 'not_null', 'latitude', count(*) FILTER (WHERE latitude IS NULL) FROM bike_stations
UNION ALL SELECT 'bike_stations', 'not_null', 'longitude', count(*) FILTER (WHERE longitude IS NULL) FROM bike_stations
UNION ALL SELECT 'bike_stations', 'not_null', 'dpcapacity', count(*) FILTER (WHERE dpcapacity IS NULL) FROM bike_stations
UNION ALL SELECT 'bike_stations', 'not_null', 'online_date', count(*) FILTER (WHERE online_date IS NULL) FROM bike_stations
UNION ALL SELECT 'bike_stations', 'max_length', 'name', count(*) FILTER (WHERE length(name) > 250) FROM bike_stations
UNION ALL SELECT 'bike_stations', 'max_length', 'city', count(*) FILTER (WHERE length(city) > 100) FROM bike_stations
