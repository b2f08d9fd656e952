-- Each club's record per league-season and side (DuckDB dialect).
WITH tc AS (SELECT team_api_id, count(*) AS n FROM team WHERE team_api_id IS NOT NULL GROUP BY team_api_id),
v AS (SELECT m.* FROM matches m
      LEFT JOIN tc h ON h.team_api_id = m.home_team_api_id
      LEFT JOIN tc a ON a.team_api_id = m.away_team_api_id
      WHERE m.home_team_goal IS NOT NULL AND m.away_team_goal IS NOT NULL AND CAST(try_strptime(split_part(trim(m.date), ' ', 1), '%Y-%m-%d') AS DATE) IS NOT NULL
        AND m.stage IS NOT NULL AND m.league_id IS NOT NULL AND h.n IS NOT NULL AND a.n = 1),
s AS (SELECT league_id, season, home_team_api_id AS team_api_id, 'home' AS side, home_team_goal AS gf, away_team_goal AS ga FROM v
      UNION ALL
      SELECT league_id, season, away_team_api_id, 'away', away_team_goal, home_team_goal FROM v)
SELECT league_id, season, team_api_id, side, CAST(count(*) AS BIGINT) AS played,
       CAST(count(*) FILTER (WHERE gf > ga) AS BIGINT) AS W,
       CAST(count(*) FILTER (WHERE gf = ga) AS BIGINT) AS D,
       CAST(count(*) FILTER (WHERE gf < ga) AS BIGINT) AS L,
       CAST(sum(gf) AS BIGINT) AS GF, CAST(sum(ga) AS BIGINT) AS GA,
       CAST(3 * count(*) FILTER (WHERE gf > ga) + count(*) FILTER (WHERE gf = ga) AS BIGINT) AS points,
       (3 * count(*) FILTER (WHERE gf > ga) + count(*) FILTER (WHERE gf = ga)) / count(*) AS points_per_match
FROM s GROUP BY league_id, season, team_api_id, side
