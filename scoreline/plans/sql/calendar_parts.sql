-- Calendar parts of every play's start time; ISO week, Sunday = 0 (DuckDB dialect).
WITH p AS (SELECT TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(floor(ts / 1000.0) AS BIGINT)) AS start_time FROM staging_events WHERE page = 'NextSong')
SELECT start_time, CAST(hour(start_time) AS INT) AS hour, CAST(day(start_time) AS INT) AS day, CAST(weekofyear(start_time) AS INT) AS week, CAST(month(start_time) AS INT) AS month, CAST(year(start_time) AS INT) AS year, CAST(dayofweek(start_time) AS INT) AS weekday FROM p
