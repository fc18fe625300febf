SELECT bikeid, count(bikeid) AS rides FROM bike_trips GROUP BY bikeid
