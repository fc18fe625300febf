WITH trips AS (
    SELECT DISTINCT trip_id, from_station_id, start_time, to_station_id, end_time FROM bike_trips
), moves AS (
    SELECT from_station_id AS station_id, start_time AS moved, 1 AS taken, 0 AS returned FROM trips
    UNION ALL SELECT to_station_id, end_time, 0, 1 FROM trips
), instants AS (
    SELECT station_id, moved, date_trunc('month', moved)::DATE AS month, sum(taken) AS taken, sum(returned) AS returned FROM moves GROUP BY ALL
), balances AS (
    SELECT *, sum(returned - taken) OVER (PARTITION BY station_id, month ORDER BY moved) AS balance FROM instants
), months AS (
    SELECT station_id, month, sum(taken)::BIGINT AS taken, sum(returned)::BIGINT AS returned,
        least(0, min(balance))::BIGINT AS lowest, greatest(0, max(balance))::BIGINT AS highest
    FROM balances GROUP BY ALL
)
SELECT m.*, s.dpcapacity AS capacity, highest - lowest > s.dpcapacity AS needs_truck
FROM months m LEFT JOIN bike_stations s ON s.id = m.station_id
