-- The three country readings of each place.
WITH p AS (SELECT DISTINCT place_id, place_name, place_url FROM places)
SELECT place_id,
       regexp_extract(place_name, '[^,]*$') AS name_country_raw,
       nullif(regexp_replace(regexp_extract(place_name, '[^,]*$'), '^\s+|\s+$', '', 'g'), '') AS name_country,
       CASE WHEN len(string_split(place_url, '/')) >= 2 THEN string_split(place_url, '/')[2] END AS url_country_raw,
       replace(CASE WHEN len(string_split(place_url, '/')) >= 2 THEN string_split(place_url, '/')[2] END, '+', ' ')
           AS url_country
FROM p
