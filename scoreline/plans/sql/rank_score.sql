-- Weighted ranking key of every standings row (DuckDB dialect).
SELECT league_id, season, stage, team_name_stats, cum_points * 10000 + GD * 50 + GF AS rank_calc FROM {club_stages}
