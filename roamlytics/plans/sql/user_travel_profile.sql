-- Per owner: placed photos, countries, visits, first and last photo time and the span.
-- include: _visits
SELECT owner, sum(photos) AS photos, count(DISTINCT country) AS countries, count(*) AS visits,
       min(start_at) AS first_at, max(end_at) AS last_at,
       (epoch(max(end_at)) - epoch(min(start_at))) / 86400.0 AS span_days
FROM visits_v GROUP BY owner
