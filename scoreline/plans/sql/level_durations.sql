-- Time per user and level from the level periods (DuckDB dialect).
WITH e AS (SELECT userid, ts, level FROM staging_events WHERE userid IS NOT NULL AND level IS NOT NULL),
f AS (SELECT *, lag(level) OVER (PARTITION BY userid ORDER BY ts, level) AS prev FROM e),
s AS (SELECT userid, level, ts AS valid_from FROM f WHERE prev IS NULL OR prev <> level),
p AS (SELECT userid, level, valid_from,
             lead(valid_from) OVER (PARTITION BY userid ORDER BY valid_from, level) AS valid_to FROM s),
l AS (SELECT userid, max(ts) AS last_ts FROM e GROUP BY userid)
SELECT p.userid, p.level, CAST(count(*) AS BIGINT) AS periods,
       CAST(sum(coalesce(p.valid_to, l.last_ts) - p.valid_from) AS BIGINT) AS duration_ms,
       bool_or(p.valid_to IS NULL) AS current
FROM p JOIN l USING (userid) GROUP BY p.userid, p.level
