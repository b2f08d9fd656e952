-- Distinct user descriptions among plays (DuckDB dialect).
WITH e AS (SELECT
    CASE WHEN regexp_matches(artist, '\S') THEN CASE WHEN strlen(artist) <= 256 THEN artist ELSE left(artist, list_max(list_filter(range(0, length(artist) + 1), lambda k: strlen(left(artist, k)) <= 256))) END END AS artist,
    CASE WHEN regexp_matches(firstname, '\S') THEN firstname END AS firstname,
    CASE WHEN regexp_matches(lastname, '\S') THEN lastname END AS lastname,
    CASE WHEN regexp_matches(gender, '\S') THEN gender END AS gender,
    CASE WHEN regexp_matches(level, '\S') THEN level END AS level,
    CASE WHEN regexp_matches(location, '\S') THEN CASE WHEN strlen(location) <= 256 THEN location ELSE left(location, list_max(list_filter(range(0, length(location) + 1), lambda k: strlen(left(location, k)) <= 256))) END END AS location,
    CASE WHEN regexp_matches(page, '\S') THEN page END AS page,
    CASE WHEN regexp_matches(song, '\S') THEN CASE WHEN strlen(song) <= 256 THEN song ELSE left(song, list_max(list_filter(range(0, length(song) + 1), lambda k: strlen(left(song, k)) <= 256))) END END AS song,
    CASE WHEN regexp_matches(useragent, '\S') THEN CASE WHEN strlen(useragent) <= 256 THEN useragent ELSE left(useragent, list_max(list_filter(range(0, length(useragent) + 1), lambda k: strlen(left(useragent, k)) <= 256))) END END AS useragent,
    length, sessionid, ts, userid, iteminsession
  FROM staging_events)
SELECT DISTINCT userid, firstname AS first_name, lastname AS last_name, gender, level
FROM e WHERE page = 'NextSong'
