-- Longest unbeaten and winning streaks per club and league-season (DuckDB dialect).
WITH tc AS (SELECT team_api_id, count(*) AS n FROM team WHERE team_api_id IS NOT NULL GROUP BY team_api_id),
v AS (SELECT m.*, CAST(try_strptime(split_part(trim(m.date), ' ', 1), '%Y-%m-%d') AS DATE) AS day FROM matches m
      LEFT JOIN tc h ON h.team_api_id = m.home_team_api_id
      LEFT JOIN tc a ON a.team_api_id = m.away_team_api_id
      WHERE m.home_team_goal IS NOT NULL AND m.away_team_goal IS NOT NULL AND CAST(try_strptime(split_part(trim(m.date), ' ', 1), '%Y-%m-%d') AS DATE) IS NOT NULL
        AND m.stage IS NOT NULL AND m.league_id IS NOT NULL AND h.n IS NOT NULL AND a.n = 1),
s AS (SELECT id, league_id, season, day, home_team_api_id AS team_api_id, home_team_goal AS gf, away_team_goal AS ga FROM v
      UNION ALL
      SELECT id, league_id, season, day, away_team_api_id, away_team_goal, home_team_goal FROM v),
r AS (SELECT *, CASE WHEN gf > ga THEN 'W' WHEN gf = ga THEN 'D' ELSE 'L' END AS result FROM s),
g AS (SELECT *, sum(CASE WHEN result = 'L' THEN 1 ELSE 0 END) OVER w AS lg,
                sum(CASE WHEN result <> 'W' THEN 1 ELSE 0 END) OVER w AS wg
      FROM r WINDOW w AS (PARTITION BY league_id, season, team_api_id ORDER BY day, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
u AS (SELECT league_id, season, team_api_id, lg, count(*) FILTER (WHERE result <> 'L') AS n FROM g GROUP BY ALL),
w AS (SELECT league_id, season, team_api_id, wg, count(*) FILTER (WHERE result = 'W') AS n FROM g GROUP BY ALL)
SELECT k.league_id, k.season, k.team_api_id,
       CAST((SELECT max(n) FROM u WHERE u.league_id = k.league_id AND u.season = k.season AND u.team_api_id = k.team_api_id) AS INT) AS longest_unbeaten,
       CAST((SELECT max(n) FROM w WHERE w.league_id = k.league_id AND w.season = k.season AND w.team_api_id = k.team_api_id) AS INT) AS longest_winning
FROM (SELECT DISTINCT league_id, season, team_api_id FROM r) k
