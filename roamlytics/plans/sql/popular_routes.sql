-- Sequences of three or more countries visited one right after the other by at least two owners and 1 % of all.
-- include: _visits
, histories AS (
    SELECT owner, list(country ORDER BY start_at, country) AS c FROM visits_v GROUP BY owner
), firsts AS (
    SELECT owner, c, unnest(range(1, len(c) - 1)) AS i FROM histories
), spans AS (
    SELECT owner, c, i, unnest(range(i + 2, len(c) + 1)) AS j FROM firsts
)
SELECT array_to_string(c[i:j], ' > ') AS route, CAST(j - i + 1 AS INTEGER) AS countries, count(DISTINCT owner) AS owners
FROM spans GROUP BY c[i:j], route, countries
HAVING count(DISTINCT owner) >= greatest(2, 0.01 * (SELECT count(*) FROM histories))
