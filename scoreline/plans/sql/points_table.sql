-- Standings after every stage of the 2015 seasons (DuckDB dialect).
SELECT league_name, season, stage, table_position, team_name_stats, W, D, L, GF, GA, GD, cum_points
FROM {club_stages}
