-- Per country, the ten tags on the most distinct placed photos.
WITH
-- include: _name_country
, p AS (SELECT DISTINCT photo_id, place_id, tags FROM photos),
tagged AS (
    SELECT DISTINCT p.photo_id, c.country, unnest(string_split_regex(lower(p.tags), '\s+')) AS tag
    FROM p JOIN (SELECT DISTINCT place_id, country FROM place_country WHERE country IS NOT NULL) c
      ON p.place_id = c.place_id
), counts AS (
    SELECT country, tag, count(*) AS photos FROM tagged WHERE tag <> '' GROUP BY country, tag
), ranked AS (
    SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY photos DESC, tag) AS INTEGER) AS rank,
           tag, photos
    FROM counts
)
SELECT * FROM ranked WHERE rank <= 10
