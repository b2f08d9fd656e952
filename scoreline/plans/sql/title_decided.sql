-- The day each title was settled, from the standings of every club on every match day (DuckDB dialect).
WITH tc AS (SELECT team_api_id, count(*) AS n FROM team WHERE team_api_id IS NOT NULL GROUP BY team_api_id),
v AS (SELECT m.*, CAST(try_strptime(split_part(trim(m.date), ' ', 1), '%Y-%m-%d') AS DATE) AS day FROM matches m
      LEFT JOIN tc h ON h.team_api_id = m.home_team_api_id
      LEFT JOIN tc a ON a.team_api_id = m.away_team_api_id
      WHERE m.home_team_goal IS NOT NULL AND m.away_team_goal IS NOT NULL AND CAST(try_strptime(split_part(trim(m.date), ' ', 1), '%Y-%m-%d') AS DATE) IS NOT NULL
        AND m.stage IS NOT NULL AND m.league_id IS NOT NULL AND h.n IS NOT NULL AND a.n = 1),
s AS (SELECT id, league_id, season, day, home_team_api_id AS team_api_id, home_team_goal AS gf, away_team_goal AS ga FROM v
      UNION ALL
      SELECT id, league_id, season, day, away_team_api_id, away_team_goal, home_team_goal FROM v),
p AS (SELECT league_id, season, team_api_id, day, CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END AS points, (gf - ga) AS gd, gf FROM s),
total AS (SELECT league_id, season, team_api_id, rank() OVER (PARTITION BY league_id, season
            ORDER BY sum(points) * 10000 + sum(gd) * 50 + sum(gf) DESC) AS place
          FROM p GROUP BY league_id, season, team_api_id),
days AS (SELECT DISTINCT league_id, season, day FROM p),
state AS (SELECT d.league_id, d.season, d.day, t.team_api_id, sum(CASE WHEN p.day <= d.day THEN points ELSE 0 END) AS points,
            count(*) FILTER (WHERE p.day > d.day) AS games_left
          FROM days d JOIN total t USING (league_id, season) JOIN p USING (league_id, season, team_api_id) GROUP BY ALL),
safe AS (SELECT c.league_id, c.season, c.team_api_id, c.day FROM state c
         JOIN total t ON t.league_id = c.league_id AND t.season = c.season AND t.team_api_id = c.team_api_id AND t.place = 1
         WHERE NOT EXISTS (SELECT 1 FROM state r WHERE r.league_id = c.league_id AND r.season = c.season AND r.day = c.day
                             AND r.team_api_id <> c.team_api_id AND r.points + 3 * r.games_left >= c.points)),
decided AS (SELECT t.league_id, t.season, t.team_api_id,
              coalesce((SELECT min(day) FROM safe x WHERE x.league_id = t.league_id AND x.season = t.season AND x.team_api_id = t.team_api_id),
                       (SELECT max(day) FROM days x WHERE x.league_id = t.league_id AND x.season = t.season)) AS decided_on
            FROM total t WHERE place = 1)
SELECT d.league_id, d.season, d.team_api_id, d.decided_on, count(*) FILTER (WHERE p.day > d.decided_on) AS matches_left
FROM decided d JOIN p USING (league_id, season, team_api_id) GROUP BY ALL
