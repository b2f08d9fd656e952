-- Shots, fouls, corners and crosses per club and league-season (DuckDB dialect).
WITH s AS (SELECT *, unnest(list_distinct([home_team_api_id, away_team_api_id])) AS club FROM matches
           WHERE COALESCE(shoton, shotoff, foulcommit, corner, cross_stat) IS NOT NULL)
SELECT league_id, season, club AS team_api_id, count(*) AS matches,
  CAST(sum(CAST(len(list_filter(regexp_extract_all(shoton, '(?s)<incident>(.*?)</incident>', 1),
           lambda b: regexp_extract(b, '(?s)<club>(.*?)</club>', 1) = CAST(club AS VARCHAR))) AS BIGINT)) AS BIGINT) AS shots_on,
  CAST(sum(CAST(len(list_filter(regexp_extract_all(shotoff, '(?s)<incident>(.*?)</incident>', 1),
           lambda b: regexp_extract(b, '(?s)<club>(.*?)</club>', 1) = CAST(club AS VARCHAR))) AS BIGINT)) AS BIGINT) AS shots_off,
  CAST(sum(CAST(len(list_filter(regexp_extract_all(foulcommit, '(?s)<incident>(.*?)</incident>', 1),
           lambda b: regexp_extract(b, '(?s)<club>(.*?)</club>', 1) = CAST(club AS VARCHAR))) AS BIGINT)) AS BIGINT) AS fouls,
  CAST(sum(CAST(len(list_filter(regexp_extract_all(corner, '(?s)<incident>(.*?)</incident>', 1),
           lambda b: regexp_extract(b, '(?s)<club>(.*?)</club>', 1) = CAST(club AS VARCHAR))) AS BIGINT)) AS BIGINT) AS corners,
  CAST(sum(CAST(len(list_filter(regexp_extract_all(cross_stat, '(?s)<incident>(.*?)</incident>', 1),
           lambda b: regexp_extract(b, '(?s)<club>(.*?)</club>', 1) = CAST(club AS VARCHAR))) AS BIGINT)) AS BIGINT) AS crosses
FROM s GROUP BY league_id, season, club
