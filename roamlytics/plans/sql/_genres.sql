-- Distinct (movie, genre) pairs and ratings whose trimmed text is a decimal number.
movie_genre AS (
    SELECT DISTINCT movie_id, g AS genre
    FROM (SELECT movie_id,
                 unnest(list_transform(string_split(coalesce(genres, ''), '|'),
                                       lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g'))) AS g
          FROM movies)
    WHERE g <> ''
), readable AS (
    SELECT user_id, movie_id, timestamp,
           CAST(regexp_replace(rating, '^\s+|\s+$', '', 'g') AS DOUBLE) AS value
    FROM ratings
    WHERE regexp_full_match(regexp_replace(rating, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)')
)
