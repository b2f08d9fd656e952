-- Away club name of every match (DuckDB dialect).
SELECT m.id, m.away_team_api_id, (SELECT min(team_long_name) FROM team t WHERE t.team_api_id = m.away_team_api_id) AS away_team FROM matches m
