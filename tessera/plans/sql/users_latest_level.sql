WITH p AS (
  SELECT CAST(trim(userId) AS INTEGER) AS user_id, firstName, lastName, gender, level, ts, sessionId, itemInSession
  FROM listen_log WHERE page = 'NextSong' AND trim(userId) <> ''
), u AS (
  SELECT user_id,
         arg_min({'f': firstName, 'l': lastName, 'g': gender}, (ts, sessionId, itemInSession)) AS first_play,
         arg_max({'v': level}, (ts, sessionId, itemInSession)) AS last_play
  FROM p GROUP BY user_id
)
SELECT user_id, first_play.f AS first_name, first_play.l AS last_name, first_play.g AS gender, last_play.v AS level FROM u
