WITH plays AS (
    SELECT DISTINCT sessionId, itemInSession, length, upper(replace(nfc_normalize(trim(regexp_replace(song, '\s+', ' ', 'g'))), 'ß', 'SS')) AS song, upper(replace(nfc_normalize(trim(regexp_replace(artist, '\s+', ' ', 'g'))), 'ß', 'SS')) AS artist
    FROM listen_log WHERE page = 'NextSong'
), songs AS (
    SELECT DISTINCT song_id, artist_id, duration, upper(replace(nfc_normalize(trim(regexp_replace(title, '\s+', ' ', 'g'))), 'ß', 'SS')) AS song, upper(replace(nfc_normalize(trim(regexp_replace(artist_name, '\s+', ' ', 'g'))), 'ß', 'SS')) AS artist FROM song_files
)
SELECT p.sessionId AS session_id, p.itemInSession AS item_in_session, s.song_id, s.artist_id, abs(s.duration - p.length) AS length_gap
FROM plays p LEFT JOIN songs s ON s.song = p.song AND s.artist = p.artist
QUALIFY row_number() OVER (PARTITION BY p.sessionId, p.itemInSession ORDER BY length_gap, s.song_id, s.artist_id) = 1
