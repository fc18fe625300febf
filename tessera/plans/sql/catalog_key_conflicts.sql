WITH s AS (
  SELECT song_id AS id, count(*) AS variants, sum(n) AS rows FROM (
    SELECT song_id, title, artist_id, year, duration, count(*) AS n FROM song_files WHERE song_id IS NOT NULL
    GROUP BY ALL) GROUP BY song_id HAVING count(*) >= 2
), a AS (
  SELECT artist_id AS id, count(*) AS variants, sum(n) AS rows FROM (
    SELECT artist_id, artist_name, artist_location, artist_latitude, artist_longitude, count(*) AS n FROM song_files WHERE artist_id IS NOT NULL
    GROUP BY ALL) GROUP BY artist_id HAVING count(*) >= 2
)
SELECT 'song' AS kind, id, variants, CAST(rows AS BIGINT) AS rows FROM s
UNION ALL
SELECT 'artist' AS kind, id, variants, CAST(rows AS BIGINT) AS rows FROM a
