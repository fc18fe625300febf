WITH p AS (
  SELECT DISTINCT ON (sessionId, itemInSession) sessionId, itemInSession, song, artist, length,
         CAST(epoch_ms(ts) AS DATE) AS day
  FROM listen_log WHERE page = 'NextSong'
), k AS (
  SELECT DISTINCT title, artist_name, floor(duration) AS fd, song_id FROM song_files
), per AS (
  SELECT p.day, k.song_id, count(DISTINCT (p.sessionId, p.itemInSession)) AS plays
  FROM p JOIN k ON p.song = k.title AND p.artist = k.artist_name AND floor(p.length) = k.fd
  GROUP BY p.day, k.song_id
), ranked AS (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY plays DESC, song_id) AS INTEGER) AS rank, song_id, plays FROM per
)
SELECT day, rank, song_id, plays FROM ranked WHERE rank <= 10
