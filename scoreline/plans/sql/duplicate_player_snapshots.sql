-- Snapshots filed more than once for one player and date (DuckDB dialect).
SELECT player_api_id, date, CAST(count(*) AS BIGINT) AS copies, min(id) AS min_id, max(id) AS max_id,
       count(DISTINCT (overall_rating, potential, preferred_foot, attacking_work_rate, defensive_work_rate,
         crossing, finishing, heading_accuracy, short_passing, volleys, dribbling, curve, free_kick_accuracy,
         long_passing, ball_control, acceleration, sprint_speed, agility, reactions, balance, shot_power,
         jumping, stamina, strength, long_shots, aggression, interceptions, positioning, vision, penalties,
         marking, standing_tackle, sliding_tackle, gk_diving, gk_handling, gk_kicking, gk_positioning,
         gk_reflexes)) > 1 AS differing
FROM player_attributes GROUP BY player_api_id, date HAVING count(*) >= 2
