SELECT artist, firstName, gender, itemInSession, lastName, length, level, location, sessionId, song,
       CAST(trim(userId) AS INTEGER) AS userId
FROM listen_log WHERE artist IS NOT NULL AND artist <> ''
