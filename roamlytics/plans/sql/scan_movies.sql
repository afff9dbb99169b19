-- One movie per movie_id from the kept landed movie lines, the latest landed winning.
WITH
-- include: _landed_split
, ranked AS (
    SELECT f[1] AS movie_id, f[2] AS title, f[3] AS genres,
           row_number() OVER (PARTITION BY f[1] ORDER BY landed_at DESC, path DESC, line_no DESC) AS n
    FROM kept WHERE feed = 'movies'
)
SELECT movie_id, title, genres FROM ranked WHERE n = 1
