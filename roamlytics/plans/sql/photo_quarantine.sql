-- Rejected landed photo lines with the reason.
WITH
-- include: _landed_split
SELECT path, line_no, landed_at, line, reason FROM judged WHERE feed = 'photos' AND reason IS NOT NULL
