-- Per genre and rated known movie: its title and number of ratings rows (movie id trimmed).
WITH
-- include: _genres
, counts AS (
    SELECT regexp_replace(movie_id, '^\s+|\s+$', '', 'g') AS movie_id, count(*) AS n_ratings FROM ratings GROUP BY 1
)
SELECT g.genre, m.movie_id, m.title, c.n_ratings
FROM counts c JOIN movies m ON c.movie_id = m.movie_id JOIN movie_genre g ON g.movie_id = m.movie_id
