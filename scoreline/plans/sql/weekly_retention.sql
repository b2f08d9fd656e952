-- Weekly retention of first-play-week cohorts (DuckDB dialect).
WITH p AS (SELECT userid, CAST(date_trunc('week', TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(floor(ts / 1000.0) AS BIGINT))) AS DATE) AS week
           FROM staging_events WHERE page = 'NextSong' AND userid IS NOT NULL AND ts IS NOT NULL),
a AS (SELECT DISTINCT userid, week FROM p),
f AS (SELECT userid, min(week) AS cohort_week FROM a GROUP BY userid),
k AS (SELECT f.cohort_week, CAST((a.week - f.cohort_week) / 7 AS INT) AS weeks_after, CAST(count(*) AS BIGINT) AS users
      FROM a JOIN f USING (userid) GROUP BY 1, 2)
SELECT k.cohort_week, k.weeks_after, k.users, s.users AS cohort_users, k.users / s.users AS share
FROM k JOIN k s ON s.cohort_week = k.cohort_week AND s.weeks_after = 0
