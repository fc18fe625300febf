SELECT 'younger' AS cohort, count(*) AS trips, max(birthyear) AS extreme_birthyear FROM bike_trips WHERE birthyear > 2000
UNION ALL
SELECT 'older' AS cohort, count(*) AS trips, min(birthyear) AS extreme_birthyear FROM bike_trips WHERE birthyear > 0 AND birthyear <= 1945
