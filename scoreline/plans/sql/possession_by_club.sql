-- Mean possession per club and season from the latest possession value (DuckDB dialect).
WITH v AS (SELECT id, league_id, season, home_team_api_id, away_team_api_id,
                  unnest(regexp_extract_all(possession, '<value>(.*?)</value>', 1)) AS body
           FROM matches WHERE possession IS NOT NULL),
p AS (SELECT *, TRY_CAST(regexp_extract(body, '<minute>(.*?)</minute>', 1) AS INT) AS minute,
             TRY_CAST(regexp_extract(body, '<homepos>(.*?)</homepos>', 1) AS INT) AS hp,
             TRY_CAST(regexp_extract(body, '<awaypos>(.*?)</awaypos>', 1) AS INT) AS ap FROM v),
m AS (SELECT id, league_id, season, home_team_api_id, away_team_api_id, arg_max(hp, (minute, hp, ap)) AS hp, arg_max(ap, (minute, hp, ap)) AS ap, count(*) AS k
      FROM p WHERE minute IS NOT NULL GROUP BY ALL),
s AS (SELECT league_id, season, home_team_api_id AS team_api_id, hp AS pos FROM m
      UNION ALL SELECT league_id, season, away_team_api_id, ap FROM m)
SELECT league_id, season, team_api_id, CAST(count(*) AS BIGINT) AS matches, avg(pos) AS mean_possession
FROM s GROUP BY league_id, season, team_api_id
