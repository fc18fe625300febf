-- Candidate rows of the insert-once songs table: every catalog row with a song_id.
SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_files WHERE song_id IS NOT NULL
