-- Matches won after being behind, from running scores per minute (DuckDB dialect).
WITH m AS (
  SELECT id, league_id, season, home_team_api_id AS h, away_team_api_id AS a, home_team_goal AS hg, away_team_goal AS ag,
         regexp_extract_all(goal, '(?s)<incident>(.*?)</incident>', 1) AS found
  FROM matches WHERE home_team_goal IS NOT NULL AND away_team_goal IS NOT NULL AND goal IS NOT NULL
), g AS (
  SELECT * EXCLUDE x, TRY_CAST(regexp_extract(x, '<minute>(\d+)</minute>', 1) AS INT) AS minute,
         TRY_CAST(regexp_extract(x, '<club>(\d+)</club>', 1) AS BIGINT) AS club, contains(x, '<kind>owngoal</kind>') AS own
  FROM (SELECT * EXCLUDE found, unnest(found) AS x FROM m)
), s AS (
  SELECT *, CAST((club = h) <> own AS INT) AS home_goal FROM g WHERE minute IS NOT NULL AND club IN (h, a)
), told AS (
  SELECT id FROM s GROUP BY id, hg, ag HAVING sum(home_goal) = hg AND count(*) - sum(home_goal) = ag
), running AS (
  SELECT *, sum(2 * home_goal - 1) OVER (PARTITION BY id ORDER BY minute RANGE UNBOUNDED PRECEDING) AS lead
  FROM s WHERE id IN (SELECT id FROM told)
)
SELECT id, league_id, season, CASE WHEN hg > ag THEN h ELSE a END AS team_api_id,
       CAST(max(CASE WHEN hg > ag THEN -lead ELSE lead END) AS INT) AS deficit
FROM running WHERE hg <> ag GROUP BY id, league_id, season, h, a, hg, ag
HAVING max(CASE WHEN hg > ag THEN -lead ELSE lead END) > 0
