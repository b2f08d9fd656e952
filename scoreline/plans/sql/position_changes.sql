-- Best, worst and final position and stages on top through the 2015 season (DuckDB dialect).
SELECT league_id, season, team_name_stats, min(table_position) AS best_position,
       max(table_position) AS worst_position,
       CAST(-max((stage, -table_position))[2] AS BIGINT) AS final_position,
       CAST(count(DISTINCT stage) FILTER (WHERE table_position = 1) AS BIGINT) AS stages_on_top
FROM {club_stages} GROUP BY league_id, season, team_name_stats
