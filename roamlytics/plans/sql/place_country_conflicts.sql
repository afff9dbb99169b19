-- Places whose trimmed name country and decoded URL country are both present and differ.
WITH p AS (SELECT DISTINCT place_id, place_name, place_url FROM places),
c AS (
    SELECT place_id,
           nullif(regexp_replace(regexp_extract(place_name, '[^,]*$'), '^\s+|\s+$', '', 'g'), '') AS name_country,
           url_decode(replace(CASE WHEN len(string_split(place_url, '/')) >= 2
                                   THEN string_split(place_url, '/')[2] END, '+', ' ')) AS url_country
    FROM p
)
SELECT * FROM c WHERE name_country IS NOT NULL AND url_country <> '' AND name_country <> url_country
