-- One row per distinct photo with year and month of a valid date.
WITH
-- include: _valid_dates
SELECT DISTINCT photo_id, owner, tags, date_taken, place_id, accuracy,
       CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month
FROM dated
