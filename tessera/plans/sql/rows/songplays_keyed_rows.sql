-- Keyed-star fact rows without their (open) songplay_id: one row per play,
-- the lowest (song_id, artist_id) among exact catalog matches.
WITH p AS (
  SELECT DISTINCT ON (sessionId, itemInSession) * FROM listen_log WHERE page = 'NextSong'
), m AS (
  SELECT title, artist_name, duration, min({'s': song_id, 'a': artist_id}) AS best FROM song_files GROUP BY ALL
)
SELECT epoch_ms(p.ts) AS start_time, CASE WHEN trim(p.userId) <> '' THEN CAST(trim(p.userId) AS INTEGER) END AS user_id,
       p.level, m.best.s AS song_id, m.best.a AS artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM p LEFT JOIN m ON m.title = p.song AND m.artist_name = p.artist AND m.duration = p.length
