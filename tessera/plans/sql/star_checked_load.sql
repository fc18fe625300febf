WITH p AS (
  SELECT *, make_timestamp(CAST(floor(ts / 1000) AS BIGINT) * 1000000) AS start_time FROM listen_log WHERE page = 'NextSong'
)
SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime(p.start_time, '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       p.start_time, CASE WHEN trim(p.userId) <> '' THEN CAST(trim(p.userId) AS INTEGER) END AS user_id,
       p.level, s.song_id, s.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM p LEFT JOIN song_files s ON s.title = p.song AND s.artist_name = p.artist AND floor(s.duration) = floor(p.length)
