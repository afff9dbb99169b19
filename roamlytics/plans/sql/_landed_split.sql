-- Landed lines with one trailing CR removed and split: tabs for photos and places,
-- double-quote-aware commas for movies and ratings (null fields for a badly quoted line).
landed AS (
    SELECT feed, path, line_no, landed_at, line, regexp_replace(line, '\r$', '') AS text FROM landed_lines
), split AS (
    SELECT *,
           CASE WHEN feed IN ('photos', 'places') THEN string_split(text, chr(9))
                WHEN regexp_full_match(text, '(?:"(?:[^"]|"")*"|[^,"][^,]*|)(?:,(?:"(?:[^"]|"")*"|[^,"][^,]*|))*')
                THEN list_transform(regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,"][^,]*|)', 1),
                                    lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END)
           END AS f,
           CASE feed WHEN 'photos' THEN 6 WHEN 'places' THEN 7 WHEN 'movies' THEN 3 ELSE 4 END AS want,
           CASE feed
               WHEN 'photos' THEN 'photo_id' || chr(9) || 'owner' || chr(9) || 'tags' || chr(9) || 'date_taken'
                                  || chr(9) || 'place_id' || chr(9) || 'accuracy'
               WHEN 'places' THEN 'place_id' || chr(9) || 'woe_id' || chr(9) || 'latitude' || chr(9) || 'longitude'
                                  || chr(9) || 'place_name' || chr(9) || 'place_type_id' || chr(9) || 'place_url'
               WHEN 'movies' THEN 'movieId,title,genres'
               ELSE 'userId,movieId,rating,timestamp' END AS header
    FROM landed
), judged AS (
    SELECT *, CASE WHEN text = '' THEN 'blank' WHEN text = header THEN 'header'
                   WHEN coalesce(len(f), -1) <> want THEN 'field_count' END AS reason
    FROM split
), kept AS (
    SELECT * FROM judged WHERE reason IS NULL
)
