WITH l AS (
  SELECT song, CAST(trim(userId) AS INTEGER) AS user_id,
         arg_max({'l': lastName, 'f': firstName}, (ts, sessionId, itemInSession)) AS r
  FROM listen_log WHERE artist IS NOT NULL AND artist <> '' AND trim(userId) <> ''
  GROUP BY 1, 2
)
SELECT song, user_id, r.l AS last_name, r.f AS first_name FROM l
