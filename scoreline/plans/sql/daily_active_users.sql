-- Daily plays, listeners and paying listeners (DuckDB dialect).
SELECT CAST(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(floor(ts / 1000.0) AS BIGINT)) AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS plays, CAST(count(DISTINCT userid) AS BIGINT) AS users,
       CAST(count(DISTINCT userid) FILTER (WHERE level = 'paid') AS BIGINT) AS paid_users
FROM staging_events WHERE page = 'NextSong' GROUP BY 1
