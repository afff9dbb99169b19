-- Moves between the countries of consecutive visits.
-- include: _visits
SELECT country AS from_country, next_country AS to_country, count(*) AS moves, count(DISTINCT owner) AS owners
FROM visits_v WHERE next_country IS NOT NULL GROUP BY country, next_country
