-- Per genre, the ordered list of its five most-rated movies.
WITH
-- include: _top_movies
SELECT genre, list({'title': title, 'n_ratings': n_ratings} ORDER BY rank) AS top FROM top GROUP BY genre
