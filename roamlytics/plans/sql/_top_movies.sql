-- The five most-rated movies per genre (every ratings row counts, movie id trimmed).
-- include: _genres
, counts AS (
    SELECT regexp_replace(movie_id, '^\s+|\s+$', '', 'g') AS movie_id, count(*) AS n_ratings FROM ratings GROUP BY 1
), ranked AS (
    SELECT g.genre,
           CAST(row_number() OVER (PARTITION BY g.genre ORDER BY c.n_ratings DESC, m.title, m.movie_id) AS INTEGER)
               AS rank,
           m.movie_id, m.title, c.n_ratings
    FROM counts c JOIN movies m ON c.movie_id = m.movie_id JOIN movie_genre g ON g.movie_id = m.movie_id
), top AS (SELECT * FROM ranked WHERE rank <= 5)
