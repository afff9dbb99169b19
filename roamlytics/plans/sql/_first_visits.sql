-- Earliest valid photo epoch second per owner and raw URL country.
-- include: _valid_dates
, lookup AS (
    SELECT DISTINCT place_id, string_split(place_url, '/')[2] AS country
    FROM places WHERE len(string_split(place_url, '/')) >= 2
), first AS (
    SELECT d.owner, l.country, CAST(min(epoch(d.ts)) AS BIGINT) AS first_seen
    FROM dated d JOIN lookup l ON d.place_id = l.place_id GROUP BY d.owner, l.country
)
