-- Per owner, country and calendar year the visit started: visit count and max, min, average,
-- total visit days (rounded half up).
-- include: _visits
SELECT owner, country, year(start_at) AS year, count(*) AS visits,
       floor((max(seconds) + 4320) / 8640) / 10 AS max_days,
       floor((min(seconds) + 4320) / 8640) / 10 AS min_days,
       floor((sum(seconds) + 4320 * count(*)) / (8640 * count(*))) / 10 AS avg_days,
       floor((sum(seconds) + 4320) / 8640) / 10 AS total_days
FROM visits_v GROUP BY owner, country, year(start_at)
