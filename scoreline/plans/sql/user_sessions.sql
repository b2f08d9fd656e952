-- Sessions split after 30 minutes of inactivity, repeated rows once (DuckDB dialect).
WITH d AS (SELECT DISTINCT * FROM staging_events WHERE userid IS NOT NULL),
g AS (SELECT userid, ts, page,
             CASE WHEN lag(ts) OVER (PARTITION BY userid ORDER BY ts) IS NULL
                    OR ts - lag(ts) OVER (PARTITION BY userid ORDER BY ts) > 1800000
                  THEN 1 ELSE 0 END AS new_session
      FROM d),
n AS (SELECT *, sum(new_session) OVER (PARTITION BY userid ORDER BY ts
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sn FROM g)
SELECT userid, min(ts) AS session_start, max(ts) AS session_end, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE page = 'NextSong') AS BIGINT) AS plays
FROM n GROUP BY userid, sn
