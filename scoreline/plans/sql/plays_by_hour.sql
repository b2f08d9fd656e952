-- Plays by weekday (Sunday 0), hour and level (DuckDB dialect).
WITH p AS (SELECT TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(floor(ts / 1000.0) AS BIGINT)) AS t, level
           FROM staging_events WHERE page = 'NextSong')
SELECT CAST(dayofweek(t) AS INT) AS weekday, CAST(hour(t) AS INT) AS hour, level,
       CAST(count(*) AS BIGINT) AS plays
FROM p GROUP BY 1, 2, 3
