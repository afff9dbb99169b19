-- The latest rating per user and movie (null timestamps oldest, ties to the greater value).
WITH r AS (
    SELECT user_id, movie_id, timestamp,
           CASE WHEN regexp_full_match(regexp_replace(rating, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)')
                THEN CAST(regexp_replace(rating, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS rating
    FROM ratings
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                                 ORDER BY timestamp DESC NULLS LAST, rating DESC NULLS LAST) AS n
    FROM r
)
SELECT user_id, movie_id, rating, timestamp FROM ranked WHERE n = 1
