WITH e AS (
  SELECT *, CAST(nullif(trim(userId), '') AS INTEGER) AS user_id FROM listen_log
), k AS (
  SELECT *, coalesce(user_id = 26 OR user_id % 50 = 0, false) AS gone, page = 'NextSong' AS play FROM e
)
SELECT 'events' AS table_name, count(*) AS rows_before, count(*) FILTER (NOT gone) AS rows_after FROM k
UNION ALL
SELECT 'songplays', count(DISTINCT (sessionId, itemInSession)), count(DISTINCT (sessionId, itemInSession)) FILTER (NOT gone) FROM k WHERE play
UNION ALL
SELECT 'users', count(DISTINCT user_id), count(DISTINCT user_id) FILTER (NOT gone) FROM k WHERE play
UNION ALL
SELECT 'time', count(DISTINCT ts), count(DISTINCT ts) FILTER (NOT gone) FROM k WHERE play
