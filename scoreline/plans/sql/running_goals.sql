-- Running goals for and against (DuckDB dialect).
SELECT league_id, season, stage, team_name_stats, GF, GA FROM {club_stages}
