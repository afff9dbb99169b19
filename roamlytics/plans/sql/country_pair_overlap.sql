-- Owners who visited both of two countries.
WITH
-- include: _name_country
,
-- include: _valid_dates
, been AS (
    SELECT DISTINCT d.owner, c.country FROM dated d JOIN place_country c ON d.place_id = c.place_id
    WHERE d.ts IS NOT NULL AND c.country IS NOT NULL
)
SELECT a.country AS country_a, b.country AS country_b, count(*) AS owners
FROM been a JOIN been b ON a.owner = b.owner AND a.country < b.country
GROUP BY a.country, b.country
