-- Ratings rows per trimmed movie id.
SELECT regexp_replace(movie_id, '^\s+|\s+$', '', 'g') AS movie_id, count(*) AS n_ratings FROM ratings GROUP BY 1
