-- Per release year from the title: rated movies, readable ratings and their mean.
WITH
-- include: _genres
, dated AS (
    SELECT movie_id, CAST(regexp_extract(regexp_replace(title, '^\s+|\s+$', '', 'g'), '\((\d{4})\)$', 1) AS INTEGER)
               AS release_year
    FROM movies
    WHERE regexp_matches(regexp_replace(title, '^\s+|\s+$', '', 'g'), '\(\d{4}\)$')
)
SELECT d.release_year, count(DISTINCT r.movie_id) AS movies, count(*) AS n_ratings, avg(r.value) AS avg_rating
FROM readable r JOIN dated d ON r.movie_id = d.movie_id GROUP BY d.release_year
