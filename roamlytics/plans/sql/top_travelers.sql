-- The ten owners with the most distinct countries, then visits, then owner.
-- include: _visits
, per_owner AS (
    SELECT owner, count(DISTINCT country) AS countries, count(*) AS visits FROM visits_v GROUP BY owner
)
SELECT CAST(row_number() OVER (ORDER BY countries DESC, visits DESC, owner) AS INTEGER) AS rank,
       owner, countries, visits
FROM per_owner ORDER BY rank LIMIT 10
