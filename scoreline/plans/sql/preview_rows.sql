-- First 20 standings rows in presentation order (DuckDB dialect).
SELECT league_name, season, stage, table_position, team_name_stats, W, D, L, GF, GA, GD, cum_points
FROM {club_stages} ORDER BY league_id, season, stage, table_position, team_name_stats, league_name, W, D, L, GF, GA, GD, cum_points
LIMIT 20
