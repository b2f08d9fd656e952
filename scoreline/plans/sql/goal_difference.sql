-- Goal difference of every standings row (DuckDB dialect).
SELECT league_id, season, stage, team_name_stats, GF, GA, GD FROM {club_stages}
