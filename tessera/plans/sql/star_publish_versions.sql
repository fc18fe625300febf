WITH plays AS (
  SELECT DISTINCT ON (sessionId, itemInSession) sessionId, itemInSession, ts, userId, level, CAST(make_timestamp(ts * 1000) AS DATE) AS day,
    EXISTS (SELECT 1 FROM song_files WHERE title = song AND artist_name = artist AND duration = length) AS matched
  FROM listen_log WHERE page = 'NextSong'
), days AS (SELECT day, CAST(ROW_NUMBER() OVER (ORDER BY day) AS INTEGER) AS version FROM (SELECT DISTINCT day FROM plays)
), users AS (
  SELECT version, userId, ARG_MAX(level, (ts, sessionId, itemInSession)) AS level
  FROM days JOIN plays ON plays.day <= days.day WHERE TRIM(userId) <> '' GROUP BY version, userId
), totals AS (SELECT version, COUNT(*) AS users, COUNT(*) FILTER (WHERE level = 'paid') AS paid_users FROM users GROUP BY version)
SELECT version, days.day, COUNT(*) AS songplays, COALESCE(MAX(users), 0) AS users, COUNT(*) FILTER (WHERE matched) AS matched,
  COALESCE(MAX(paid_users), 0) AS paid_users
FROM days JOIN plays ON plays.day <= days.day LEFT JOIN totals USING (version) GROUP BY version, days.day
