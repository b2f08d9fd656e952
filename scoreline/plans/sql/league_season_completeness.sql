-- Each league-season against a full double round robin (DuckDB dialect).
WITH c AS (SELECT league_id, season, count(DISTINCT club) AS clubs FROM (
             SELECT league_id, season, home_team_api_id AS club FROM matches
             UNION ALL SELECT league_id, season, away_team_api_id FROM matches) WHERE club IS NOT NULL GROUP BY ALL),
p AS (SELECT league_id, season, count(*) AS pairs_seen, count(*) FILTER (WHERE n > 1) AS pairs_repeated FROM (
        SELECT league_id, season, home_team_api_id, away_team_api_id, count(*) AS n FROM matches
        WHERE home_team_api_id IS NOT NULL AND away_team_api_id IS NOT NULL AND home_team_api_id <> away_team_api_id
        GROUP BY ALL) GROUP BY ALL),
b AS (SELECT league_id, season, count(DISTINCT stage) AS stages, count(*) AS matches FROM matches GROUP BY ALL)
SELECT b.league_id, b.season, CAST(coalesce(c.clubs, 0) AS BIGINT) AS clubs, CAST(b.stages AS BIGINT) AS stages,
       CAST(b.matches AS BIGINT) AS matches,
       CAST(coalesce(c.clubs, 0) * (coalesce(c.clubs, 0) - 1) AS BIGINT) AS expected_matches,
       CAST(coalesce(c.clubs, 0) * (coalesce(c.clubs, 0) - 1) - coalesce(p.pairs_seen, 0) AS BIGINT) AS pairs_missing,
       CAST(coalesce(p.pairs_repeated, 0) AS BIGINT) AS pairs_repeated
FROM b LEFT JOIN c ON c.league_id = b.league_id AND c.season = b.season
LEFT JOIN p ON p.league_id = b.league_id AND p.season = b.season
