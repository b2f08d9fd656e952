-- Events and pages before the first play of every reported session (DuckDB dialect).
WITH f AS (SELECT sessionid, min(ts) FILTER (WHERE page = 'NextSong') AS first_play_ts
           FROM staging_events GROUP BY sessionid),
e AS (SELECT e.sessionid, e.page, f.first_play_ts,
             (f.first_play_ts IS NULL OR e.ts < f.first_play_ts) AS before
      FROM staging_events e JOIN f ON e.sessionid IS NOT DISTINCT FROM f.sessionid)
SELECT sessionid, CAST(count(*) AS BIGINT) AS events, min(first_play_ts) AS first_play_ts,
       CAST(count(*) FILTER (WHERE before) AS BIGINT) AS events_before_first_play,
       coalesce(list_sort(list_distinct(list(page) FILTER (WHERE before AND page IS NOT NULL))), []) AS pages_before_first_play
FROM e GROUP BY sessionid
