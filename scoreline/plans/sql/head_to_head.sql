-- Head-to-head record of every pair of distinct clubs (DuckDB dialect).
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
p AS (SELECT least(home_team_api_id, away_team_api_id) AS team_a, greatest(home_team_api_id, away_team_api_id) AS team_b,
             CASE WHEN home_team_api_id < away_team_api_id THEN home_team_goal ELSE away_team_goal END AS ga_,
             CASE WHEN home_team_api_id < away_team_api_id THEN away_team_goal ELSE home_team_goal END AS gb_
      FROM v WHERE home_team_api_id <> away_team_api_id)
SELECT team_a, team_b, CAST(count(*) AS BIGINT) AS matches,
       CAST(count(*) FILTER (WHERE ga_ > gb_) AS BIGINT) AS wins_a,
       CAST(count(*) FILTER (WHERE ga_ < gb_) AS BIGINT) AS wins_b,
       CAST(count(*) FILTER (WHERE ga_ = gb_) AS BIGINT) AS draws,
       CAST(sum(ga_) AS BIGINT) AS goals_a, CAST(sum(gb_) AS BIGINT) AS goals_b
FROM p GROUP BY team_a, team_b
