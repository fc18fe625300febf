WITH src AS (
  SELECT *, CAST(trim(userId) AS INTEGER) AS uid FROM listen_log WHERE artist IS NOT NULL AND artist <> ''
)
SELECT 'session_songs' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT sessionId, itemInSession FROM src)
UNION ALL
SELECT 'user_session', count(*) FROM (SELECT DISTINCT uid, sessionId, itemInSession FROM src WHERE uid IS NOT NULL)
UNION ALL
SELECT 'song_listened_by', count(*) FROM (SELECT DISTINCT song, uid FROM src WHERE uid IS NOT NULL AND song IS NOT NULL)
