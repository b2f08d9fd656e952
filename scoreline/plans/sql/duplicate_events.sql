-- Exact repeats in the event log (DuckDB dialect).
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM staging_events)) AS BIGINT) AS distinct_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM staging_events)) AS BIGINT) AS repeated_rows,
       CAST(count(*) FILTER (WHERE page = 'NextSong')
            - (SELECT count(*) FROM (SELECT DISTINCT * FROM staging_events WHERE page = 'NextSong')) AS BIGINT)
         AS repeated_plays
FROM staging_events
