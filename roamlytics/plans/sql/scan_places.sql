-- One typed place per place_id from the kept landed place lines, the latest landed winning.
WITH
-- include: _landed_split
, typed AS (
    SELECT path, line_no, landed_at, f[1] AS place_id, f[2] AS woe_id,
           CASE WHEN regexp_full_match(regexp_replace(f[3], '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)')
                THEN CAST(regexp_replace(f[3], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS latitude,
           CASE WHEN regexp_full_match(regexp_replace(f[4], '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)')
                THEN CAST(regexp_replace(f[4], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS longitude,
           f[5] AS place_name,
           CASE WHEN regexp_full_match(regexp_replace(f[6], '^\s+|\s+$', '', 'g'), '[+-]?\d+')
                THEN TRY_CAST(regexp_replace(f[6], '^\s+|\s+$', '', 'g') AS INTEGER) END AS place_type_id,
           f[7] AS place_url,
           nullif(regexp_replace(regexp_extract(f[5], '[^,]*$'), '^\s+|\s+$', '', 'g'), '') AS country
    FROM kept WHERE feed = 'places'
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY landed_at DESC, path DESC, line_no DESC) AS n
    FROM typed
)
SELECT place_id, woe_id, latitude, longitude, place_name, place_type_id, place_url, country FROM ranked WHERE n = 1
