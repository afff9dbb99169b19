-- One row per distinct photo.
SELECT DISTINCT photo_id, owner, tags, date_taken, place_id, accuracy FROM photos
