-- Every photo row as 'owner, date_taken, place_id', nulls written empty.
SELECT coalesce(owner, '') || ', ' || coalesce(date_taken, '') || ', ' || coalesce(place_id, '') AS line
FROM photos
