-- Per country: distinct visitors, visits, total and mean visit days.
-- include: _visits
SELECT country, count(DISTINCT owner) AS visitors, count(*) AS visits,
       sum(seconds) / 86400.0 AS total_days, sum(seconds) / 86400.0 / count(*) AS avg_days
FROM visits_v GROUP BY country
