-- Per-user listening profile (DuckDB dialect).
WITH p AS (SELECT *, CAST(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(floor(ts / 1000.0) AS BIGINT)) AS DATE) AS day
           FROM staging_events WHERE page = 'NextSong' AND userid IS NOT NULL)
SELECT userid, CAST(count(*) AS BIGINT) AS plays, CAST(count(DISTINCT day) AS BIGINT) AS active_days,
       CAST(count(DISTINCT sessionid) AS BIGINT) AS sessions,
       CAST(count(DISTINCT (song, artist)) AS BIGINT) AS distinct_songs,
       arg_max(level, (ts, CASE WHEN level = 'paid' THEN 1 ELSE 0 END)) AS last_level
FROM p GROUP BY userid
