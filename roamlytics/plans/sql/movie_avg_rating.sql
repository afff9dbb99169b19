-- Per known movie with a readable rating: title, count and mean.
WITH
-- include: _genres
SELECT m.movie_id, m.title, count(*) AS n_ratings, avg(r.value) AS avg_rating
FROM readable r JOIN movies m ON r.movie_id = m.movie_id GROUP BY m.movie_id, m.title
