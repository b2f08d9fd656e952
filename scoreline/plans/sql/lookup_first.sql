-- League and home club names of every match, smallest if several (DuckDB dialect).
SELECT m.id, m.league_id, m.home_team_api_id, (SELECT min(name) FROM league l WHERE l.id = m.league_id) AS league_name, (SELECT min(team_long_name) FROM team t WHERE t.team_api_id = m.home_team_api_id) AS home_team FROM matches m
