-- Per owner, the way from photo to photo in kilometres and its longest leg, by the law of haversines.
WITH
-- include: _valid_dates
, located AS (
    SELECT DISTINCT d.photo_id, d.owner, d.ts, radians(l.latitude) AS lat, radians(l.longitude) AS lon
    FROM dated d JOIN places l ON d.place_id = l.place_id
    WHERE d.ts IS NOT NULL AND l.latitude BETWEEN -90 AND 90 AND l.longitude BETWEEN -180 AND 180
), legs AS (
    SELECT owner, lat, lon, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0
    FROM located WINDOW w AS (PARTITION BY owner ORDER BY ts, photo_id)
), measured AS (
    SELECT owner, CASE WHEN lat0 IS NULL THEN 0 ELSE 2 * 6371 * asin(least(1, sqrt(
        power(sin((lat - lat0) / 2), 2) + cos(lat) * cos(lat0) * power(sin((lon - lon0) / 2), 2)))) END AS km
    FROM legs
)
SELECT owner, sum(km) AS distance_km, max(km) AS longest_leg_km FROM measured GROUP BY owner
