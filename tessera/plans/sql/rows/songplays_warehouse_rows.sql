-- Warehouse-star fact rows without their (open) songplay_id: distinct plays
-- matched on title and artist name.
SELECT DISTINCT epoch_ms(l.ts) AS start_time, CASE WHEN trim(l.userId) <> '' THEN CAST(trim(l.userId) AS INTEGER) END AS user_id,
       l.level, s.song_id, s.artist_id, l.sessionId AS session_id, l.location, l.userAgent AS user_agent
FROM listen_log l JOIN song_files s ON s.title = l.song AND s.artist_name = l.artist
WHERE l.page = 'NextSong'
