-- Each distinct photo's date as a zone-less timestamp and epoch seconds, null when invalid.
WITH
-- include: _valid_dates
SELECT DISTINCT photo_id, date_taken, ts AS taken_at, CAST(epoch(ts) AS BIGINT) AS taken_epoch FROM dated
