WITH plays AS (
  SELECT DISTINCT CAST(userId AS INTEGER) AS user_id, ts, sessionId, itemInSession, firstName, lastName, gender, level
  FROM listen_log WHERE page = 'NextSong' AND TRIM(userId) <> ''
), compared AS (
  SELECT *, ROW_NUMBER() OVER w AS n, LAG({'f': firstName, 'l': lastName, 'g': gender, 'v': level}) OVER w AS earlier
  FROM plays WINDOW w AS (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession)
)
SELECT user_id, ROW_NUMBER() OVER p AS period, firstName AS first_name, lastName AS last_name, gender, level,
  make_timestamp(ts * 1000) AS valid_from, make_timestamp(LEAD(ts) OVER p * 1000) AS valid_to
FROM compared
WHERE n = 1 OR earlier['f'] IS DISTINCT FROM firstName OR earlier['l'] IS DISTINCT FROM lastName
  OR earlier['g'] IS DISTINCT FROM gender OR earlier['v'] IS DISTINCT FROM level
WINDOW p AS (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession)
