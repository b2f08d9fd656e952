-- Session id followed by the start time text (DuckDB dialect).
WITH p AS (SELECT sessionid, TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(floor(ts / 1000.0) AS BIGINT)) AS start_time FROM staging_events WHERE page = 'NextSong')
SELECT sessionid, start_time, CAST(sessionid AS VARCHAR) || strftime(start_time, '%Y-%m-%d %H:%M:%S') AS key_text FROM p
