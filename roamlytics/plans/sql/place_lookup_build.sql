-- Place id to plus-decoded URL country, for places whose URL has a country part.
SELECT DISTINCT place_id, replace(string_split(place_url, '/')[2], '+', ' ') AS country
FROM places WHERE len(string_split(place_url, '/')) >= 2
