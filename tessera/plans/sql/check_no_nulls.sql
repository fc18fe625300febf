SELECT table_name, column_name, null_count, null_count = 0 AS passed FROM (
SELECT 'song_files' AS table_name, 'song_id' AS column_name, count(*) FILTER (WHERE song_id IS NULL) AS null_count FROM song_files
UNION ALL SELECT 'song_files', 'artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM song_files
UNION ALL SELECT 'listen_log', 'ts', count(*) FILTER (WHERE ts IS NULL) FROM listen_log
UNION ALL SELECT 'listen_log', 'userId', count(*) FILTER (WHERE userId IS NULL) FROM listen_log
UNION ALL SELECT 'listen_log', 'artist', count(*) FILTER (WHERE artist IS NULL) FROM listen_log
UNION ALL SELECT 'bike_trips', 'birthyear', count(*) FILTER (WHERE birthyear IS NULL) FROM bike_trips
UNION ALL SELECT 'cell_extract', 'vendor', count(*) FILTER (WHERE vendor IS NULL) FROM cell_extract
)
