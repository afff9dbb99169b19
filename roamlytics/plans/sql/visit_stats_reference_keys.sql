-- Visit statistics keyed by the untrimmed text after the last comma of the place name.
WITH place_country AS (
    SELECT DISTINCT place_id, regexp_extract(place_name, '[^,]*$') AS country FROM places
), lookup AS (
    SELECT * FROM place_country WHERE country IS NOT NULL AND country <> ''
),
-- include: _valid_dates
, placed AS (
    SELECT DISTINCT d.owner, d.ts, l.country
    FROM dated d JOIN lookup l ON d.place_id = l.place_id WHERE d.ts IS NOT NULL
), marked AS (
    SELECT *, lag(country) OVER (PARTITION BY owner ORDER BY ts, country) AS prev FROM placed
), last_seen AS (
    SELECT owner, max(ts) AS last_ts FROM placed GROUP BY owner
), starts AS (
    SELECT owner, ts, country FROM marked WHERE prev IS NULL OR prev <> country
), v AS (
    SELECT s.owner, s.country,
           CAST(epoch(coalesce(lead(s.ts) OVER (PARTITION BY s.owner ORDER BY s.ts, s.country), l.last_ts))
                - epoch(s.ts) AS BIGINT) AS seconds
    FROM starts s JOIN last_seen l ON s.owner = l.owner
)
SELECT owner, country, count(*) AS visits,
       floor((max(seconds) + 4320) / 8640) / 10 AS max_days,
       floor((min(seconds) + 4320) / 8640) / 10 AS min_days,
       floor((sum(seconds) + 4320 * count(*)) / (8640 * count(*))) / 10 AS avg_days,
       floor((sum(seconds) + 4320) / 8640) / 10 AS total_days
FROM v GROUP BY owner, country
