WITH p AS (
  SELECT DISTINCT ON (sessionId, itemInSession) song, artist, length
  FROM listen_log WHERE page = 'NextSong'
), c AS (
  SELECT
    CASE
      WHEN EXISTS (SELECT 1 FROM song_files s WHERE s.title = p.song AND s.artist_name = p.artist AND s.duration = p.length) THEN 'exact'
      WHEN EXISTS (SELECT 1 FROM song_files s WHERE s.title = p.song AND s.artist_name = p.artist AND floor(s.duration) = floor(p.length)) THEN 'whole_second'
      WHEN EXISTS (SELECT 1 FROM song_files s WHERE s.title = p.song AND s.artist_name = p.artist) THEN 'title_artist'
      WHEN EXISTS (SELECT 1 FROM song_files s WHERE s.artist_name = p.artist) THEN 'artist_only'
      ELSE 'none'
    END AS match_class
  FROM p
)
SELECT match_class, count(*) AS plays FROM c GROUP BY match_class
