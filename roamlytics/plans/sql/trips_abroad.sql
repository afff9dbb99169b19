-- Runs of visits outside the owner's home country, numbered per owner.
-- include: _visits
, stays AS (
    SELECT owner, country, sum(seconds) AS s, count(*) AS n FROM visits_v GROUP BY owner, country
), homes AS (
    SELECT owner, country AS home FROM stays
    QUALIFY row_number() OVER (PARTITION BY owner ORDER BY s DESC, n DESC, country) = 1
), flagged AS (
    SELECT v.*, v.country = h.home AS at_home,
           count(*) FILTER (v.country = h.home) OVER (PARTITION BY v.owner ORDER BY v.start_at, v.country) AS homecomings
    FROM visits_v v JOIN homes h ON v.owner = h.owner
), stops AS (
    SELECT owner, homecomings, country, min(start_at) AS first_at, max(end_at) AS last_at
    FROM flagged WHERE NOT at_home GROUP BY owner, homecomings, country
)
SELECT owner, CAST(row_number() OVER (PARTITION BY owner ORDER BY homecomings) AS INTEGER) AS trip,
       min(first_at) AS started_at, max(last_at) AS ended_at,
       (epoch(max(last_at)) - epoch(min(first_at))) / 86400 AS days, list(country ORDER BY first_at, country) AS countries
FROM stops GROUP BY owner, homecomings
