-- Users who cancelled, with what came before (DuckDB dialect).
WITH c AS (SELECT userid, min(ts) AS cancelled_ts FROM staging_events WHERE auth = 'Cancelled' AND userid IS NOT NULL GROUP BY userid)
SELECT userid, cancelled_ts,
       (SELECT count(*) FROM staging_events e WHERE e.userid = c.userid AND page = 'NextSong' AND ts < cancelled_ts) AS plays,
       (SELECT level FROM staging_events e WHERE e.userid = c.userid AND ts < cancelled_ts ORDER BY ts DESC, level DESC LIMIT 1) AS level
FROM c
