-- Count and mean of readable ratings per genre and UTC year of the rating.
WITH
-- include: _genres
SELECT g.genre, CAST(year(to_timestamp(r.timestamp) AT TIME ZONE 'UTC') AS INTEGER) AS year,
       count(*) AS n_ratings, avg(r.value) AS avg_rating
FROM readable r JOIN movie_genre g ON r.movie_id = g.movie_id
WHERE r.timestamp IS NOT NULL
GROUP BY ALL
