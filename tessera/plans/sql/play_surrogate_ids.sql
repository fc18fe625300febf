WITH p AS (
  SELECT DISTINCT ON (sessionId, itemInSession) sessionId, itemInSession, ts
  FROM listen_log WHERE page = 'NextSong'
)
SELECT row_number() OVER (ORDER BY ts, sessionId, itemInSession) AS songplay_id,
       sessionId AS session_id, itemInSession AS item_in_session, epoch_ms(ts) AS start_time
FROM p
