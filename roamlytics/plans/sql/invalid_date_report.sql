-- Per owner with an unreadable date: distinct photos and those with an invalid date.
WITH
-- include: _valid_dates
, p AS (SELECT DISTINCT photo_id, owner, ts FROM dated)
SELECT owner, count(*) AS photos, count(*) FILTER (WHERE ts IS NULL) AS invalid
FROM p GROUP BY owner HAVING count(*) FILTER (WHERE ts IS NULL) > 0
