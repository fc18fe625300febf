WITH l AS (
  SELECT arg_max({'a': artist, 's': song, 'n': length}, ts) AS r
  FROM listen_log WHERE artist IS NOT NULL AND artist <> '' AND sessionId = 338 AND itemInSession = 4
  GROUP BY sessionId, itemInSession
)
SELECT r.a AS artist, r.s AS song, r.n AS length FROM l
