-- Songs heard in the same sessions, by the share of sessions they have in common (DuckDB dialect).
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
  FROM staging_events),
s AS (SELECT
    CASE WHEN regexp_matches(artist_id, '\S') THEN artist_id END AS artist_id,
    CASE WHEN regexp_matches(artist_name, '\S') THEN CASE WHEN strlen(artist_name) <= 256 THEN artist_name ELSE left(artist_name, list_max(list_filter(range(0, length(artist_name) + 1), lambda k: strlen(left(artist_name, k)) <= 256))) END END AS artist_name,
    CASE WHEN regexp_matches(artist_location, '\S') THEN CASE WHEN strlen(artist_location) <= 256 THEN artist_location ELSE left(artist_location, list_max(list_filter(range(0, length(artist_location) + 1), lambda k: strlen(left(artist_location, k)) <= 256))) END END AS artist_location,
    CASE WHEN regexp_matches(song_id, '\S') THEN song_id END AS song_id,
    CASE WHEN regexp_matches(title, '\S') THEN CASE WHEN strlen(title) <= 256 THEN title ELSE left(title, list_max(list_filter(range(0, length(title) + 1), lambda k: strlen(left(title, k)) <= 256))) END END AS title,
    artist_latitude, artist_longitude, duration, year
  FROM staging_songs)
, f AS (SELECT s.song_id AS songid, p.sessionid
  FROM (SELECT *, TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(floor(ts / 1000.0) AS BIGINT)) AS start_time
        FROM e WHERE page = 'NextSong') p
  LEFT JOIN s ON p.song = s.title AND p.artist = s.artist_name
             AND CAST(round(p.length) AS DECIMAL(18,0)) = CAST(round(s.duration) AS DECIMAL(18,0))
),
h AS (SELECT DISTINCT sessionid, songid FROM f WHERE songid IS NOT NULL),
n AS (SELECT songid, count(*) AS n FROM h GROUP BY songid),
t AS (SELECT a.songid, b.songid AS related_songid, count(*) AS together
      FROM h a JOIN h b ON a.sessionid = b.sessionid AND a.songid <> b.songid GROUP BY ALL),
r AS (SELECT t.*, together / (x.n + y.n - together) AS similarity FROM t
      JOIN n x ON x.songid = t.songid JOIN n y ON y.songid = t.related_songid)
SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY songid ORDER BY similarity DESC, together DESC, related_songid) AS INT) AS rank FROM r)
WHERE rank <= 10
