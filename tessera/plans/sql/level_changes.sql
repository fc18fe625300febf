WITH p AS (
  SELECT DISTINCT ON (sessionId, itemInSession) sessionId, itemInSession, ts, level, CAST(trim(userId) AS INTEGER) AS user_id
  FROM listen_log WHERE page = 'NextSong' AND trim(userId) <> ''
), o AS (
  SELECT user_id, ts, level, lag(level) OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession) AS prev FROM p
)
SELECT user_id, epoch_ms(ts) AS changed_at, prev AS from_level, level AS to_level
FROM o WHERE prev IS NOT NULL AND level IS DISTINCT FROM prev
