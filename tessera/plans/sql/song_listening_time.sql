WITH ends AS (
  SELECT DISTINCT sessionId, itemInSession, page, ts, song, artist, length FROM listen_log WHERE page IN ('NextSong', 'Logout')
), heard AS (
  SELECT *, (LEAD(ts) OVER (PARTITION BY sessionId ORDER BY ts, itemInSession) - ts) / 1000.0 AS until FROM ends
), catalog AS (SELECT DISTINCT song_id, title, artist_name, FLOOR(duration) AS len FROM song_files)
SELECT song_id, COUNT(*) AS plays, SUM(LEAST(length, COALESCE(until, length))) AS heard_seconds,
  COUNT(*) FILTER (WHERE until < length - 1) AS skipped
FROM heard JOIN catalog ON title = song AND artist_name = artist AND len = FLOOR(length)
WHERE page = 'NextSong' GROUP BY song_id
