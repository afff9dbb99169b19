-- Each owner's placed photos with valid dates as (date_taken, country), by time, country, date text.
WITH place_country AS (
    SELECT DISTINCT place_id,
           regexp_replace(regexp_extract(place_name, '[^,]*$'), '^\s+|\s+$', '', 'g') AS country
    FROM places
), lookup AS (
    SELECT * FROM place_country WHERE country IS NOT NULL AND country <> ''
),
-- include: _valid_dates
SELECT d.owner, list({'date_taken': d.date_taken, 'country': l.country} ORDER BY d.ts, l.country, d.date_taken)
           AS timeline
FROM dated d JOIN lookup l ON d.place_id = l.place_id
WHERE d.ts IS NOT NULL
GROUP BY d.owner
