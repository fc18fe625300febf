SELECT count(*) AS distinct_vendors, CAST(2 AS BIGINT) AS expected, count(*) = 2 AS passed
FROM (SELECT DISTINCT vendor FROM cell_extract)
