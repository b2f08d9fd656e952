-- Per reported session id (DuckDB dialect).
SELECT sessionid, CAST(count(DISTINCT userid) AS BIGINT) AS users, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE page = 'NextSong') AS BIGINT) AS plays,
       min(ts) AS first_ts, max(ts) AS last_ts,
       CAST(floor((max(ts) - min(ts)) / 1000) AS BIGINT) AS duration_s
FROM staging_events GROUP BY sessionid
