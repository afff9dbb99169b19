-- Distinct photos with a missing or unknown place id.
WITH p AS (SELECT DISTINCT photo_id, owner, place_id FROM photos)
SELECT photo_id, owner, place_id,
       CASE WHEN place_id IS NULL OR place_id = '' THEN 'missing' ELSE 'unknown' END AS reason
FROM p
WHERE place_id IS NULL OR place_id = '' OR place_id NOT IN (SELECT place_id FROM places)
