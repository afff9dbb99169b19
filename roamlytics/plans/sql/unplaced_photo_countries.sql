-- Each dated photo without a known place, with the country of its owner's placed photo nearest in time.
WITH
-- include: _name_country
,
-- include: _valid_dates
, known AS (
    SELECT DISTINCT d.photo_id, d.owner, d.ts, c.country
    FROM dated d LEFT JOIN (SELECT DISTINCT place_id, country FROM place_country WHERE country IS NOT NULL) c
      ON d.place_id = c.place_id
    WHERE d.ts IS NOT NULL
), ranked AS (
    SELECT u.photo_id, u.owner, u.ts, p.country, CAST(abs(epoch(u.ts) - epoch(p.ts)) AS BIGINT) AS gap,
           row_number() OVER (PARTITION BY u.photo_id ORDER BY abs(epoch(u.ts) - epoch(p.ts)), p.ts, p.country) AS n
    FROM known u LEFT JOIN known p ON p.owner = u.owner AND p.country IS NOT NULL
    WHERE u.country IS NULL
)
SELECT photo_id, owner, ts AS taken_at, country, gap AS gap_seconds FROM ranked WHERE n = 1
