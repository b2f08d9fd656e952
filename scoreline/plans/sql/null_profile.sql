-- NULL count of every column of every input table (DuckDB dialect).
SELECT 'country' AS table_name, column_name, CAST(null_count AS BIGINT) AS null_count,
       (SELECT CAST(count(*) AS BIGINT) FROM country) AS row_count,
       null_count / (SELECT count(*) FROM country) AS null_share
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM country) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'league' AS table_name, column_name, CAST(null_count AS BIGINT) AS null_count,
       (SELECT CAST(count(*) AS BIGINT) FROM league) AS row_count,
       null_count / (SELECT count(*) FROM league) AS null_share
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM league) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'team' AS table_name, column_name, CAST(null_count AS BIGINT) AS null_count,
       (SELECT CAST(count(*) AS BIGINT) FROM team) AS row_count,
       null_count / (SELECT count(*) FROM team) AS null_share
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM team) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'team_attributes' AS table_name, column_name, CAST(null_count AS BIGINT) AS null_count,
       (SELECT CAST(count(*) AS BIGINT) FROM team_attributes) AS row_count,
       null_count / (SELECT count(*) FROM team_attributes) AS null_share
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM team_attributes) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'player' AS table_name, column_name, CAST(null_count AS BIGINT) AS null_count,
       (SELECT CAST(count(*) AS BIGINT) FROM player) AS row_count,
       null_count / (SELECT count(*) FROM player) AS null_share
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM player) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'player_attributes' AS table_name, column_name, CAST(null_count AS BIGINT) AS null_count,
       (SELECT CAST(count(*) AS BIGINT) FROM player_attributes) AS row_count,
       null_count / (SELECT count(*) FROM player_attributes) AS null_share
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM player_attributes) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'matches' AS table_name, column_name, CAST(null_count AS BIGINT) AS null_count,
       (SELECT CAST(count(*) AS BIGINT) FROM matches) AS row_count,
       null_count / (SELECT count(*) FROM matches) AS null_share
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM matches) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'staging_songs' AS table_name, column_name, CAST(null_count AS BIGINT) AS null_count,
       (SELECT CAST(count(*) AS BIGINT) FROM staging_songs) AS row_count,
       null_count / (SELECT count(*) FROM staging_songs) AS null_share
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM staging_songs) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'staging_events' AS table_name, column_name, CAST(null_count AS BIGINT) AS null_count,
       (SELECT CAST(count(*) AS BIGINT) FROM staging_events) AS row_count,
       null_count / (SELECT count(*) FROM staging_events) AS null_share
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM staging_events) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
