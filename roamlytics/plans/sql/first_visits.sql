-- Earliest valid photo time per owner and raw URL country (null when no valid date).
WITH
-- include: _first_visits
SELECT owner, country, first_seen FROM first
