-- Rules each match breaks for the standings transform (DuckDB dialect).
WITH tc AS (SELECT team_api_id, count(*) AS n FROM team WHERE team_api_id IS NOT NULL GROUP BY team_api_id),
m AS (SELECT m.id, m.season, m.home_team_goal, m.away_team_goal, m.stage, m.league_id,
             CAST(try_strptime(split_part(trim(m.date), ' ', 1), '%Y-%m-%d') AS DATE) AS day, h.n AS hn, a.n AS an
      FROM matches m LEFT JOIN tc h ON h.team_api_id = m.home_team_api_id
      LEFT JOIN tc a ON a.team_api_id = m.away_team_api_id)
SELECT id, season, 'null_goal' AS reason FROM m WHERE home_team_goal IS NULL OR away_team_goal IS NULL
UNION ALL SELECT id, season, 'bad_date' FROM m WHERE day IS NULL
UNION ALL SELECT id, season, 'null_stage' FROM m WHERE stage IS NULL
UNION ALL SELECT id, season, 'null_league' FROM m WHERE league_id IS NULL
UNION ALL SELECT id, season, 'unknown_home_team' FROM m WHERE hn IS NULL
UNION ALL SELECT id, season, 'unknown_away_team' FROM m WHERE an IS NULL
UNION ALL SELECT id, season, 'ambiguous_away_team' FROM m WHERE an >= 2
