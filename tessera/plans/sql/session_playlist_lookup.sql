WITH s AS (SELECT min(sessionId) AS sid FROM listen_log WHERE TRY_CAST(trim(userId) AS INTEGER) = 26),
l AS (
  SELECT itemInSession, arg_max({'a': artist, 's': song, 'f': firstName, 'l': lastName}, ts) AS r
  FROM listen_log, s
  WHERE artist IS NOT NULL AND artist <> '' AND TRY_CAST(trim(userId) AS INTEGER) = 26 AND sessionId = s.sid
  GROUP BY itemInSession
)
SELECT itemInSession AS item_in_session, r.a AS artist, r.s AS song, r.f AS first_name, r.l AS last_name
FROM l ORDER BY itemInSession
