-- Seconds listened per user and day, each play cut off by the next (DuckDB dialect).
WITH p AS (SELECT userid, ts, max(CASE WHEN length > 0 AND NOT isnan(length) THEN length ELSE 0 END) AS length
           FROM staging_events WHERE page = 'NextSong' AND userid IS NOT NULL GROUP BY userid, ts),
n AS (SELECT *, lead(ts) OVER (PARTITION BY userid ORDER BY ts) AS next_ts FROM p)
SELECT userid, CAST(make_timestamp(ts * 1000) AS DATE) AS day, sum(least(length, coalesce((next_ts - ts) / 1000, length))) AS seconds
FROM n GROUP BY ALL
