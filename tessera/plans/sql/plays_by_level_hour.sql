WITH p AS (
  SELECT DISTINCT ON (sessionId, itemInSession) sessionId, itemInSession, level, userId, epoch_ms(ts) AS t
  FROM listen_log WHERE page = 'NextSong'
)
SELECT CAST(t AS DATE) AS day, CAST(hour(t) AS INTEGER) AS hour, level,
       count(*) AS plays,
       count(DISTINCT CASE WHEN trim(userId) <> '' THEN userId END) AS users
FROM p GROUP BY 1, 2, 3
