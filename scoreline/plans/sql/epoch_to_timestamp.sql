-- Start time of every play (DuckDB dialect).
SELECT ts, TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(floor(ts / 1000.0) AS BIGINT)) AS start_time FROM staging_events WHERE page = 'NextSong'
