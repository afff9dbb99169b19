-- Typed photo records of the kept landed photo lines.
WITH
-- include: _landed_split
SELECT path, line_no, landed_at, f[1] AS photo_id, f[2] AS owner, f[3] AS tags, f[4] AS date_taken, f[5] AS place_id,
       CASE WHEN regexp_full_match(regexp_replace(f[6], '^\s+|\s+$', '', 'g'), '[+-]?\d+')
            THEN TRY_CAST(regexp_replace(f[6], '^\s+|\s+$', '', 'g') AS INTEGER) END AS accuracy
FROM kept WHERE feed = 'photos'
