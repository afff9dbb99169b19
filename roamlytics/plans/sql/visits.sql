-- One row per visit with its start, end, length in seconds and distinct photos.
-- include: _visits
SELECT owner, country, start_at, end_at, seconds, photos FROM visits_v
