WITH l AS (
  SELECT sessionId, itemInSession, arg_max({'a': artist, 's': song, 'n': length}, ts) AS r
  FROM listen_log WHERE artist IS NOT NULL AND artist <> ''
  GROUP BY sessionId, itemInSession
)
SELECT sessionId AS session_id, itemInSession AS item_in_session, r.a AS artist, r.s AS song, r.n AS length FROM l
