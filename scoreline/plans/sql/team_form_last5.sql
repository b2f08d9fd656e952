-- Results of the five previous valid matches of the club in the league-season (DuckDB dialect).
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
f AS (SELECT id, team_api_id,
             coalesce(string_agg(result, '') OVER (PARTITION BY league_id, season, team_api_id ORDER BY day, id
                                                   ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), '') AS form
      FROM r)
SELECT id, team_api_id, form,
       CAST(3 * (length(form) - length(replace(form, 'W', ''))) + (length(form) - length(replace(form, 'D', ''))) AS INT) AS form_points,
       CAST(length(form) AS INT) AS form_games
FROM f
