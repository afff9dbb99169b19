-- Pairs of owners at the same town or neighbourhood on the same day.
WITH
-- include: _valid_dates
, seen AS (
    SELECT DISTINCT owner, place_id, CAST(ts AS DATE) AS day FROM dated
    WHERE ts IS NOT NULL AND place_id IN (SELECT place_id FROM places WHERE place_type_id IN (7, 22))
)
SELECT a.owner AS owner_a, b.owner AS owner_b, count(DISTINCT a.day) AS days, count(DISTINCT a.place_id) AS places,
       min(a.day) AS first_day, max(a.day) AS last_day
FROM seen a JOIN seen b ON a.place_id = b.place_id AND a.day = b.day AND a.owner < b.owner
GROUP BY a.owner, b.owner
