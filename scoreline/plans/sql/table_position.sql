-- Table position of every standings row (DuckDB dialect).
SELECT league_id, season, stage, team_name_stats, table_position FROM {club_stages}
