-- Distinct owners and photos of every area that a place name spells out, from the place itself to its country.
WITH named AS (
    SELECT DISTINCT place_id, list_transform(string_split(place_name, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS p
    FROM places
), filled AS (
    SELECT place_id, list_filter(p, lambda x: x <> '') AS p FROM named WHERE p[-1] <> ''
), firsts AS (
    SELECT place_id, p, unnest(range(1, len(p) + 1)) AS i FROM filled
), areas AS (
    SELECT DISTINCT place_id, array_to_string(p[i:], ', ') AS area, CASE WHEN i < len(p) THEN array_to_string(p[i + 1:], ', ') END AS part_of
    FROM firsts
)
SELECT area, part_of, count(DISTINCT owner) AS owners, count(DISTINCT photo_id) AS photos
FROM photos JOIN areas USING (place_id) GROUP BY area, part_of
