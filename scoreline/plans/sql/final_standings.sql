-- End-of-season table per league-season over valid matches (DuckDB dialect).
WITH tc AS (SELECT team_api_id, count(*) AS n FROM team WHERE team_api_id IS NOT NULL GROUP BY team_api_id),
v AS (SELECT m.*, CAST(try_strptime(split_part(trim(m.date), ' ', 1), '%Y-%m-%d') AS DATE) AS day FROM matches m
      LEFT JOIN tc h ON h.team_api_id = m.home_team_api_id
      LEFT JOIN tc a ON a.team_api_id = m.away_team_api_id
      WHERE m.home_team_goal IS NOT NULL AND m.away_team_goal IS NOT NULL AND CAST(try_strptime(split_part(trim(m.date), ' ', 1), '%Y-%m-%d') AS DATE) IS NOT NULL
        AND m.stage IS NOT NULL AND m.league_id IS NOT NULL AND h.n IS NOT NULL AND a.n = 1),
s AS (SELECT id, league_id, season, day, home_team_api_id AS team_api_id, home_team_goal AS gf, away_team_goal AS ga FROM v
      UNION ALL
      SELECT id, league_id, season, day, away_team_api_id, away_team_goal, home_team_goal FROM v),
r AS (SELECT *, CASE WHEN gf > ga THEN 'W' WHEN gf = ga THEN 'D' ELSE 'L' END AS result FROM s)
SELECT league_id, season, team_api_id,
       (SELECT min(team_long_name) FROM team t WHERE t.team_api_id = x.team_api_id) AS team_name,
       played, W, D, L, GF, GA, GF - GA AS GD, 3 * W + D AS points,
       CAST(rank() OVER (PARTITION BY league_id, season ORDER BY (3 * W + D) * 10000 + (GF - GA) * 50 + GF DESC) AS BIGINT) AS position
FROM (SELECT league_id, season, team_api_id, CAST(count(*) AS BIGINT) AS played,
             CAST(count(*) FILTER (WHERE result = 'W') AS BIGINT) AS W,
             CAST(count(*) FILTER (WHERE result = 'D') AS BIGINT) AS D,
             CAST(count(*) FILTER (WHERE result = 'L') AS BIGINT) AS L,
             CAST(sum(gf) AS BIGINT) AS GF, CAST(sum(ga) AS BIGINT) AS GA
      FROM r GROUP BY league_id, season, team_api_id) x
