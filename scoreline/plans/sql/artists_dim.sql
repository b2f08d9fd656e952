-- Distinct artist descriptions, coordinates rounded half away from zero (DuckDB dialect).
WITH s AS (SELECT
    CASE WHEN regexp_matches(artist_id, '\S') THEN artist_id END AS artist_id,
    CASE WHEN regexp_matches(artist_name, '\S') THEN CASE WHEN strlen(artist_name) <= 256 THEN artist_name ELSE left(artist_name, list_max(list_filter(range(0, length(artist_name) + 1), lambda k: strlen(left(artist_name, k)) <= 256))) END END AS artist_name,
    CASE WHEN regexp_matches(artist_location, '\S') THEN CASE WHEN strlen(artist_location) <= 256 THEN artist_location ELSE left(artist_location, list_max(list_filter(range(0, length(artist_location) + 1), lambda k: strlen(left(artist_location, k)) <= 256))) END END AS artist_location,
    CASE WHEN regexp_matches(song_id, '\S') THEN song_id END AS song_id,
    CASE WHEN regexp_matches(title, '\S') THEN CASE WHEN strlen(title) <= 256 THEN title ELSE left(title, list_max(list_filter(range(0, length(title) + 1), lambda k: strlen(left(title, k)) <= 256))) END END AS title,
    artist_latitude, artist_longitude, duration, year
  FROM staging_songs)
SELECT DISTINCT artist_id AS artistid, artist_name AS name, artist_location AS location,
       CAST(round(artist_latitude) AS DECIMAL(18,0)) AS lattitude,
       CAST(round(artist_longitude) AS DECIMAL(18,0)) AS longitude
FROM s
