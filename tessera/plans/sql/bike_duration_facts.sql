SELECT bikeid, max(tripduration) AS max_tripduration, min(tripduration) AS min_tripduration,
       CAST(avg(tripduration) AS DOUBLE) AS average_tripduration
FROM bike_trips GROUP BY bikeid
