-- First, last and peak rating per player (DuckDB dialect).
WITH s AS (SELECT id, player_api_id, date, overall_rating, potential, preferred_foot, CAST(try_strptime(split_part(trim(date), ' ', 1), '%Y-%m-%d') AS DATE) AS day FROM player_attributes WHERE overall_rating IS NOT NULL)
SELECT player_api_id, CAST(count(*) AS BIGINT) AS snapshots,
       CAST(arg_min(overall_rating, (day, -id)) AS INT) AS first_rating,
       CAST(arg_max(overall_rating, (day, id)) AS INT) AS last_rating,
       CAST(max(overall_rating) AS INT) AS peak_rating,
       CAST(arg_max(overall_rating, (day, id)) - arg_min(overall_rating, (day, -id)) AS INT) AS rating_change
FROM s GROUP BY player_api_id
