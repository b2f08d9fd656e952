-- Running wins, draws and losses (DuckDB dialect).
SELECT league_id, season, stage, team_name_stats, W, D, L FROM {club_stages}
