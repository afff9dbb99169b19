-- Per owner, the country with the most visit time.
-- include: _visits
, per_country AS (
    SELECT owner, country, sum(seconds) AS s, count(*) AS visits FROM visits_v GROUP BY owner, country
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY owner ORDER BY s DESC, visits DESC, country) AS r FROM per_country
)
SELECT owner, country, s / 86400.0 AS total_days, visits FROM ranked WHERE r = 1
