-- Per country: distinct visitors, visitors with two or more visits there, and their share.
-- include: _visits
SELECT country, count(*) AS visitors, count(*) FILTER (WHERE n >= 2) AS returning,
       count(*) FILTER (WHERE n >= 2) / count(*) AS return_share
FROM (SELECT country, owner, count(*) AS n FROM visits_v GROUP BY country, owner)
GROUP BY country
