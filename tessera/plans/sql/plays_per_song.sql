WITH p AS (
  SELECT DISTINCT ON (sessionId, itemInSession) sessionId, itemInSession, song, artist, length, userId
  FROM listen_log WHERE page = 'NextSong'
), k AS (
  SELECT DISTINCT title, artist_name, floor(duration) AS fd, song_id FROM song_files
)
SELECT k.song_id,
       count(DISTINCT (p.sessionId, p.itemInSession)) AS plays,
       count(DISTINCT CASE WHEN trim(p.userId) <> '' THEN p.userId END) AS listeners
FROM p JOIN k ON p.song = k.title AND p.artist = k.artist_name AND floor(p.length) = k.fd
GROUP BY k.song_id
