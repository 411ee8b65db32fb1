-- Top200 chart rows fanned out to the MD5 ids of their track's artists.
WITH fmt AS (SELECT region, date, substr(url, 34) AS track_id, streams FROM chart_entries WHERE chart = 'top200'),
bridge AS ({{api_track_to_artist}})
SELECT f.region, f.date, md5(b.artist) AS artist_id, f.streams
FROM fmt f JOIN bridge b ON f.track_id = b.track_id
