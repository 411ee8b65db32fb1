-- Top200 chart rows fanned out to their track's genres.
WITH fmt AS (SELECT region, date, substr(url, 34) AS track_id, streams FROM chart_entries WHERE chart = 'top200'),
bridge AS ({{api_track_to_genre}})
SELECT f.region, f.date, b.genre, f.streams
FROM fmt f JOIN bridge b ON f.track_id = b.track_id
