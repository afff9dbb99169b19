-- Photos upserted with landed photo records by photo_id, the latest landed record winning.
WITH
-- include: _landed_split
, fresh AS (
    SELECT f[1] AS photo_id, f[2] AS owner, f[3] AS tags, f[4] AS date_taken, f[5] AS place_id,
           CASE WHEN regexp_full_match(regexp_replace(f[6], '^\s+|\s+$', '', 'g'), '[+-]?\d+')
                THEN TRY_CAST(regexp_replace(f[6], '^\s+|\s+$', '', 'g') AS INTEGER) END AS accuracy,
           1 AS src, landed_at, path, line_no
    FROM kept WHERE feed = 'photos'
), allrows AS (
    SELECT * FROM fresh
    UNION ALL
    SELECT photo_id, owner, tags, date_taken, place_id, accuracy, 0, NULL, NULL, NULL FROM photos
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY photo_id
                                 ORDER BY src DESC, landed_at DESC NULLS LAST, path DESC NULLS LAST,
                                          line_no DESC NULLS LAST) AS n
    FROM allrows
)
SELECT photo_id, owner, tags, date_taken, place_id, accuracy FROM ranked WHERE n = 1
