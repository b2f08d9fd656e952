-- Rows of every input table (DuckDB dialect).
SELECT 'country' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM country
UNION ALL SELECT 'league' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM league
UNION ALL SELECT 'player' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM player
UNION ALL SELECT 'player_attributes' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM player_attributes
UNION ALL SELECT 'team' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM team
UNION ALL SELECT 'team_attributes' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM team_attributes
UNION ALL SELECT 'match' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM matches
UNION ALL SELECT 'staging_events' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM staging_events
UNION ALL SELECT 'staging_songs' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM staging_songs
