-- Every incident of the match texts as a row (DuckDB dialect).
WITH t AS (
  UNPIVOT (SELECT id, league_id, season, goal, shoton, shotoff, foulcommit, card, cross_stat, corner FROM matches)
  ON goal, shoton, shotoff, foulcommit, card, cross_stat, corner INTO NAME incident_type VALUE body
), i AS (
  SELECT id, league_id, season, incident_type, regexp_extract_all(body, '(?s)<incident>(.*?)</incident>', 1) AS found FROM t
), r AS (
  SELECT * EXCLUDE found, CAST(unnest(range(1, len(found) + 1)) AS INT) AS position, unnest(found) AS x FROM i
)
SELECT id, league_id, season, incident_type, position,
       TRY_CAST(nullif(regexp_extract(x, '<minute>([+-]?\d+)</minute>', 1), '') AS INT) AS minute,
       TRY_CAST(nullif(regexp_extract(x, '<club>([+-]?\d+)</club>', 1), '') AS BIGINT) AS team_api_id,
       TRY_CAST(nullif(regexp_extract(x, '<player>([+-]?\d+)</player>', 1), '') AS BIGINT) AS player_api_id,
       nullif(regexp_extract(x, '(?s)<kind>(.*?)</kind>', 1), '') AS kind,
       TRY_CAST(nullif(regexp_extract(x, '<ref>([+-]?\d+)</ref>', 1), '') AS BIGINT) AS ref
FROM r
