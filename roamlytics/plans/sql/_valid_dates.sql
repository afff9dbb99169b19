-- Photos with their date read as a zone-less timestamp when valid (y-M-d H:m:s, four-digit year not 0000).
dated AS (
    SELECT *,
           CASE WHEN regexp_full_match(date_taken, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
                 AND NOT starts_with(date_taken, '0000')
                THEN try_strptime(date_taken, '%Y-%m-%d %H:%M:%S') END AS ts
    FROM photos
)
