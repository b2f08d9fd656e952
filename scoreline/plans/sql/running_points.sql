-- Running points per club row of the 2015 standings (DuckDB dialect).
SELECT league_id, season, stage, team_name_stats, cum_points FROM {club_stages}
