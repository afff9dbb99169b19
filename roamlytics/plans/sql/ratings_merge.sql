-- Ratings and landed rating records together: the latest rating per user and movie.
WITH
-- include: _landed_split
, fresh AS (
    SELECT f[1] AS user_id, f[2] AS movie_id, f[3] AS rating_text,
           CASE WHEN regexp_full_match(regexp_replace(f[4], '^\s+|\s+$', '', 'g'), '[+-]?\d+')
                THEN TRY_CAST(regexp_replace(f[4], '^\s+|\s+$', '', 'g') AS BIGINT) END AS timestamp
    FROM kept WHERE feed = 'ratings'
), allrows AS (
    SELECT user_id, movie_id, rating_text, timestamp FROM fresh
    UNION ALL
    SELECT user_id, movie_id, rating, timestamp FROM ratings
), typed AS (
    SELECT user_id, movie_id, timestamp,
           CASE WHEN regexp_full_match(regexp_replace(rating_text, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)')
                THEN CAST(regexp_replace(rating_text, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS rating
    FROM allrows
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                                 ORDER BY timestamp DESC NULLS LAST, rating DESC NULLS LAST) AS n
    FROM typed
)
SELECT user_id, movie_id, rating, timestamp FROM ranked WHERE n = 1
