-- Visits and distinct visitors per country and month the visit started.
-- include: _visits
SELECT country, strftime(start_at, '%Y-%m') AS month, count(*) AS visits, count(DISTINCT owner) AS visitors
FROM visits_v GROUP BY ALL
