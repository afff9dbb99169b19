-- Per country, the five places with the most distinct photos.
WITH
-- include: _name_country
, counts AS (
    SELECT place_id, count(DISTINCT photo_id) AS photos FROM photos GROUP BY place_id
), ranked AS (
    SELECT c.country, CAST(row_number() OVER (PARTITION BY c.country ORDER BY n.photos DESC, c.place_id) AS INTEGER)
               AS rank, c.place_id, c.place_name, n.photos
    FROM place_country c JOIN counts n ON c.place_id = n.place_id
    WHERE c.country IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= 5
