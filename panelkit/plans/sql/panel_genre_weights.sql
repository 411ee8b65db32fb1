-- How often each charted track lists each of the panel's genres.
SELECT track_id, genre, count(*) AS weight FROM ({{api_track_to_genre}})
WHERE genre IN ('pop', 'rap', 'rock', 'edm', 'hip hop', 'trap latino', 'reggaeton', 'electropop', 'dance pop', 'pop rap', 'musica mexicana',
                'trap', 'modern rock', 'classic rock', 'uk pop', 'k-pop', 'tropical house', 'melodic rap', 'canadian pop', 'modern bollywood')
GROUP BY track_id, genre
