WITH p AS (
  SELECT DISTINCT ON (sessionId, itemInSession) sessionId, itemInSession,
         make_timestamp(CAST(floor(ts / 1000) AS BIGINT) * 1000000) AS start_time
  FROM listen_log WHERE page = 'NextSong'
)
SELECT md5(CAST(sessionId AS VARCHAR) || strftime(start_time, '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       sessionId AS session_id, start_time, count(*) AS plays
FROM p GROUP BY 1, 2, 3 HAVING count(*) >= 2
