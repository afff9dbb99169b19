-- Places with their trimmed name country (null when empty), one row per place_id.
place_country AS (
    SELECT DISTINCT place_id, place_name,
           nullif(regexp_replace(regexp_extract(place_name, '[^,]*$'), '^\s+|\s+$', '', 'g'), '') AS country
    FROM places
)
