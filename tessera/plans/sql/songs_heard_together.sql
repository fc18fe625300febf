WITH heard AS (
    SELECT DISTINCT l.sessionId, s.song_id FROM listen_log l
    JOIN song_files s ON s.title = l.song AND s.artist_name = l.artist AND floor(s.duration) = floor(l.length)
    WHERE l.page = 'NextSong'
), pairs AS (
    SELECT a.song_id, b.song_id AS other_song_id, count(*) AS sessions
    FROM heard a JOIN heard b ON a.sessionId = b.sessionId AND a.song_id <> b.song_id GROUP BY ALL
)
SELECT song_id, row_number() OVER (PARTITION BY song_id ORDER BY sessions DESC, other_song_id) AS rank, other_song_id, sessions
FROM pairs QUALIFY rank <= 10
