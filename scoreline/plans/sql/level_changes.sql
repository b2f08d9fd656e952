-- Level periods per user (DuckDB dialect).
WITH e AS (SELECT userid, ts, level FROM staging_events WHERE userid IS NOT NULL AND level IS NOT NULL),
f AS (SELECT *, lag(level) OVER (PARTITION BY userid ORDER BY ts, level) AS prev FROM e),
s AS (SELECT userid, level, ts AS valid_from FROM f WHERE prev IS NULL OR prev <> level)
SELECT userid, level, valid_from,
       lead(valid_from) OVER (PARTITION BY userid ORDER BY valid_from, level) AS valid_to,
       lead(valid_from) OVER (PARTITION BY userid ORDER BY valid_from, level) IS NULL AS is_current
FROM s
