-- Latest usable rating snapshot per player (DuckDB dialect).
WITH s AS (SELECT id, player_api_id, date, overall_rating, potential, preferred_foot, CAST(try_strptime(split_part(trim(date), ' ', 1), '%Y-%m-%d') AS DATE) AS day FROM player_attributes WHERE overall_rating IS NOT NULL),
b AS (SELECT *, row_number() OVER (PARTITION BY player_api_id ORDER BY day DESC NULLS LAST, id DESC) AS rn FROM s)
SELECT player_api_id, (SELECT min(player_name) FROM player p WHERE p.player_api_id = b.player_api_id) AS player_name,
       id, date, overall_rating, potential, preferred_foot
FROM b WHERE rn = 1
