-- Every photo row with a matching place and the place's trimmed name country.
WITH
-- include: _name_country
SELECT p.photo_id, p.owner, p.date_taken, p.place_id, c.country
FROM photos p JOIN (SELECT DISTINCT place_id, country FROM place_country WHERE country IS NOT NULL) c
  ON p.place_id = c.place_id
