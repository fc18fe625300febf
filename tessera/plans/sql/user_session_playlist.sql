WITH l AS (
  SELECT CAST(trim(userId) AS INTEGER) AS user_id, sessionId AS session_id, itemInSession AS item_in_session,
         arg_max({'a': artist, 's': song, 'f': firstName, 'l': lastName}, ts) AS r
  FROM listen_log WHERE artist IS NOT NULL AND artist <> '' AND trim(userId) <> ''
  GROUP BY 1, 2, 3
)
SELECT user_id, session_id, item_in_session, r.a AS artist, r.s AS song, r.f AS first_name, r.l AS last_name
FROM l ORDER BY 1, 2, 3
