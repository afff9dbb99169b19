-- Readable ratings per genre and value.
WITH
-- include: _genres
SELECT g.genre, r.value AS rating, count(*) AS n
FROM readable r JOIN movie_genre g ON r.movie_id = g.movie_id GROUP BY g.genre, r.value
