SELECT 'bike_trips' AS table_name, count(*) AS row_count, count(*) > 0 AS passed FROM bike_trips
UNION ALL SELECT 'bike_stations', count(*), count(*) > 0 FROM bike_stations
UNION ALL SELECT 'cell_extract', count(*), count(*) > 0 FROM cell_extract
