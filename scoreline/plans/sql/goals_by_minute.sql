-- Goal incidents per 15-minute band of every league-season (DuckDB dialect).
WITH i AS (SELECT league_id, season,
                  unnest(regexp_extract_all(goal, '<incident>(.*?)</incident>', 1)) AS b
           FROM matches WHERE goal IS NOT NULL),
k AS (SELECT league_id, season,
             try_cast(regexp_extract(b, '<minute>(.*?)</minute>', 1) AS INT) AS minute,
             regexp_extract(b, '<kind>(.*?)</kind>', 1) AS kind
      FROM i)
SELECT league_id, season,
       CAST(CASE WHEN minute <= 15 THEN 1 WHEN minute > 90 THEN 91
                 ELSE floor((minute - 1) / 15) * 15 + 1 END AS INT) AS band_start,
       CAST(count(*) AS BIGINT) AS goals,
       CAST(count(*) FILTER (WHERE kind = 'header') AS BIGINT) AS headers,
       CAST(count(*) FILTER (WHERE kind = 'penalty') AS BIGINT) AS penalties,
       CAST(count(*) FILTER (WHERE kind = 'owngoal') AS BIGINT) AS own_goals
FROM k WHERE minute IS NOT NULL
GROUP BY ALL
