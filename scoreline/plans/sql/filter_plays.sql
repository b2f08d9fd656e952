-- Song-play events (DuckDB dialect).
SELECT * FROM staging_events WHERE page = 'NextSong'
