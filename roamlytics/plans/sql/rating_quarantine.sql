-- Rejected landed rating lines with the reason.
WITH
-- include: _landed_split
SELECT path, line_no, landed_at, line, reason FROM judged WHERE feed = 'ratings' AND reason IS NOT NULL
