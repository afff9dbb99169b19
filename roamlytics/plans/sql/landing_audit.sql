-- Every landed line of every file, counted once by what it is.
WITH
-- include: _landed_split
, kinds AS (
    SELECT *, CASE WHEN text = '' THEN 'blank' WHEN text = header AND feed <> 'places' THEN 'header'
                   WHEN coalesce(len(f), -1) = want THEN 'accepted' ELSE 'rejected' END AS kind
    FROM split WHERE feed IN ('photos', 'places', 'movies', 'ratings')
)
SELECT feed, path, landed_at, count(*) AS lines, count(*) FILTER (kind = 'accepted') AS accepted,
       count(*) FILTER (kind = 'header') AS headers, count(*) FILTER (kind = 'blank') AS blank,
       count(*) FILTER (kind = 'rejected') AS rejected,
       greatest(max(line_no), 0) - count(DISTINCT line_no) FILTER (line_no >= 1) AS missing,
       CAST(row_number() OVER (PARTITION BY feed, path ORDER BY landed_at) AS INTEGER) AS landing
FROM kinds GROUP BY feed, path, landed_at
