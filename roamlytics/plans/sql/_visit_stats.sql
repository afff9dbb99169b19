-- include: _visits
, stats AS (
    SELECT owner, country, count(*) AS visits,
           floor((max(seconds) + 4320) / 8640) / 10 AS max_days,
           floor((min(seconds) + 4320) / 8640) / 10 AS min_days,
           floor((sum(seconds) + 4320 * count(*)) / (8640 * count(*))) / 10 AS avg_days,
           floor((sum(seconds) + 4320) / 8640) / 10 AS total_days,
           min(start_at) AS first_start
    FROM visits_v GROUP BY owner, country
)
