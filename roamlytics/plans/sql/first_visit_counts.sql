-- The first five (owner, country) pairs of the first visits with their row counts.
WITH
-- include: _first_visits
SELECT owner, country, count(*) AS n FROM first GROUP BY owner, country ORDER BY owner, country LIMIT 5
