-- Values breaking a declared primary-key or unique rule (DuckDB dialect).
SELECT 'country' AS table_name, 'primary key' AS constraint_type, 'id' AS column_name, CAST(id AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences FROM country WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'country', 'primary key', 'id', NULL, CAST(count(*) AS BIGINT) FROM country WHERE id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'league' AS table_name, 'primary key' AS constraint_type, 'id' AS column_name, CAST(id AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences FROM league WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'league', 'primary key', 'id', NULL, CAST(count(*) AS BIGINT) FROM league WHERE id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'team' AS table_name, 'primary key' AS constraint_type, 'id' AS column_name, CAST(id AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences FROM team WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'team', 'primary key', 'id', NULL, CAST(count(*) AS BIGINT) FROM team WHERE id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'team_attributes' AS table_name, 'primary key' AS constraint_type, 'id' AS column_name, CAST(id AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences FROM team_attributes WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'team_attributes', 'primary key', 'id', NULL, CAST(count(*) AS BIGINT) FROM team_attributes WHERE id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'player' AS table_name, 'primary key' AS constraint_type, 'id' AS column_name, CAST(id AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences FROM player WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'player', 'primary key', 'id', NULL, CAST(count(*) AS BIGINT) FROM player WHERE id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'player_attributes' AS table_name, 'primary key' AS constraint_type, 'id' AS column_name, CAST(id AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences FROM player_attributes WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'player_attributes', 'primary key', 'id', NULL, CAST(count(*) AS BIGINT) FROM player_attributes WHERE id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'matches' AS table_name, 'primary key' AS constraint_type, 'id' AS column_name, CAST(id AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences FROM matches WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'matches', 'primary key', 'id', NULL, CAST(count(*) AS BIGINT) FROM matches WHERE id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'country', 'unique', 'name', CAST(name AS VARCHAR), CAST(count(*) AS BIGINT) FROM country WHERE name IS NOT NULL GROUP BY name HAVING count(*) >= 2
UNION ALL
SELECT 'league', 'unique', 'name', CAST(name AS VARCHAR), CAST(count(*) AS BIGINT) FROM league WHERE name IS NOT NULL GROUP BY name HAVING count(*) >= 2
UNION ALL
SELECT 'player', 'unique', 'player_api_id', CAST(player_api_id AS VARCHAR), CAST(count(*) AS BIGINT) FROM player WHERE player_api_id IS NOT NULL GROUP BY player_api_id HAVING count(*) >= 2
UNION ALL
SELECT 'player', 'unique', 'player_fifa_api_id', CAST(player_fifa_api_id AS VARCHAR), CAST(count(*) AS BIGINT) FROM player WHERE player_fifa_api_id IS NOT NULL GROUP BY player_fifa_api_id HAVING count(*) >= 2
UNION ALL
SELECT 'team', 'unique', 'team_api_id', CAST(team_api_id AS VARCHAR), CAST(count(*) AS BIGINT) FROM team WHERE team_api_id IS NOT NULL GROUP BY team_api_id HAVING count(*) >= 2
UNION ALL
SELECT 'matches', 'unique', 'match_api_id', CAST(match_api_id AS VARCHAR), CAST(count(*) AS BIGINT) FROM matches WHERE match_api_id IS NOT NULL GROUP BY match_api_id HAVING count(*) >= 2
