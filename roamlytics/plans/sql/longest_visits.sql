-- Per country, the three longest visits.
-- include: _visits
, ranked AS (
    SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY seconds DESC, start_at, owner) AS INTEGER)
               AS rank, owner, start_at, seconds
    FROM visits_v
)
SELECT * FROM ranked WHERE rank <= 3
