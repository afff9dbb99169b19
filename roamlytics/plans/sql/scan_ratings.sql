-- Typed ratings of the kept landed rating lines.
WITH
-- include: _landed_split
SELECT path, line_no, landed_at, f[1] AS user_id, f[2] AS movie_id,
       CASE WHEN regexp_full_match(regexp_replace(f[3], '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)')
            THEN CAST(regexp_replace(f[3], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS rating,
       CASE WHEN regexp_full_match(regexp_replace(f[4], '^\s+|\s+$', '', 'g'), '[+-]?\d+')
            THEN TRY_CAST(regexp_replace(f[4], '^\s+|\s+$', '', 'g') AS BIGINT) END AS timestamp
FROM kept WHERE feed = 'ratings'
