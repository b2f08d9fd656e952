-- References pointing at nothing, per relation (DuckDB dialect).
SELECT 'matches.country_id' AS relation, CAST(count(*) AS BIGINT) AS checked,
       CAST(count(*) FILTER (WHERE k.key IS NULL) AS BIGINT) AS missing,
       CAST(count(DISTINCT r.ref) FILTER (WHERE k.key IS NULL) AS BIGINT) AS distinct_missing
FROM (SELECT country_id AS ref FROM matches) r LEFT JOIN (SELECT DISTINCT id AS key FROM country WHERE id IS NOT NULL) k ON k.key = r.ref
WHERE r.ref IS NOT NULL
UNION ALL
SELECT 'matches.league_id' AS relation, CAST(count(*) AS BIGINT) AS checked,
       CAST(count(*) FILTER (WHERE k.key IS NULL) AS BIGINT) AS missing,
       CAST(count(DISTINCT r.ref) FILTER (WHERE k.key IS NULL) AS BIGINT) AS distinct_missing
FROM (SELECT league_id AS ref FROM matches) r LEFT JOIN (SELECT DISTINCT id AS key FROM league WHERE id IS NOT NULL) k ON k.key = r.ref
WHERE r.ref IS NOT NULL
UNION ALL
SELECT 'league.country_id' AS relation, CAST(count(*) AS BIGINT) AS checked,
       CAST(count(*) FILTER (WHERE k.key IS NULL) AS BIGINT) AS missing,
       CAST(count(DISTINCT r.ref) FILTER (WHERE k.key IS NULL) AS BIGINT) AS distinct_missing
FROM (SELECT country_id AS ref FROM league) r LEFT JOIN (SELECT DISTINCT id AS key FROM country WHERE id IS NOT NULL) k ON k.key = r.ref
WHERE r.ref IS NOT NULL
UNION ALL
SELECT 'matches.home_team_api_id' AS relation, CAST(count(*) AS BIGINT) AS checked,
       CAST(count(*) FILTER (WHERE k.key IS NULL) AS BIGINT) AS missing,
       CAST(count(DISTINCT r.ref) FILTER (WHERE k.key IS NULL) AS BIGINT) AS distinct_missing
FROM (SELECT home_team_api_id AS ref FROM matches) r LEFT JOIN (SELECT DISTINCT team_api_id AS key FROM team WHERE team_api_id IS NOT NULL) k ON k.key = r.ref
WHERE r.ref IS NOT NULL
UNION ALL
SELECT 'matches.away_team_api_id' AS relation, CAST(count(*) AS BIGINT) AS checked,
       CAST(count(*) FILTER (WHERE k.key IS NULL) AS BIGINT) AS missing,
       CAST(count(DISTINCT r.ref) FILTER (WHERE k.key IS NULL) AS BIGINT) AS distinct_missing
FROM (SELECT away_team_api_id AS ref FROM matches) r LEFT JOIN (SELECT DISTINCT team_api_id AS key FROM team WHERE team_api_id IS NOT NULL) k ON k.key = r.ref
WHERE r.ref IS NOT NULL
UNION ALL
SELECT 'team_attributes.team_api_id' AS relation, CAST(count(*) AS BIGINT) AS checked,
       CAST(count(*) FILTER (WHERE k.key IS NULL) AS BIGINT) AS missing,
       CAST(count(DISTINCT r.ref) FILTER (WHERE k.key IS NULL) AS BIGINT) AS distinct_missing
FROM (SELECT team_api_id AS ref FROM team_attributes) r LEFT JOIN (SELECT DISTINCT team_api_id AS key FROM team WHERE team_api_id IS NOT NULL) k ON k.key = r.ref
WHERE r.ref IS NOT NULL
UNION ALL
SELECT 'matches.lineup' AS relation, CAST(count(*) AS BIGINT) AS checked,
       CAST(count(*) FILTER (WHERE k.key IS NULL) AS BIGINT) AS missing,
       CAST(count(DISTINCT r.ref) FILTER (WHERE k.key IS NULL) AS BIGINT) AS distinct_missing
FROM (SELECT home_player_1 AS ref FROM matches UNION ALL SELECT home_player_2 AS ref FROM matches UNION ALL SELECT home_player_3 AS ref FROM matches UNION ALL SELECT home_player_4 AS ref FROM matches UNION ALL SELECT home_player_5 AS ref FROM matches UNION ALL SELECT home_player_6 AS ref FROM matches UNION ALL SELECT home_player_7 AS ref FROM matches UNION ALL SELECT home_player_8 AS ref FROM matches UNION ALL SELECT home_player_9 AS ref FROM matches UNION ALL SELECT home_player_10 AS ref FROM matches UNION ALL SELECT home_player_11 AS ref FROM matches UNION ALL SELECT away_player_1 AS ref FROM matches UNION ALL SELECT away_player_2 AS ref FROM matches UNION ALL SELECT away_player_3 AS ref FROM matches UNION ALL SELECT away_player_4 AS ref FROM matches UNION ALL SELECT away_player_5 AS ref FROM matches UNION ALL SELECT away_player_6 AS ref FROM matches UNION ALL SELECT away_player_7 AS ref FROM matches UNION ALL SELECT away_player_8 AS ref FROM matches UNION ALL SELECT away_player_9 AS ref FROM matches UNION ALL SELECT away_player_10 AS ref FROM matches UNION ALL SELECT away_player_11 AS ref FROM matches) r LEFT JOIN (SELECT DISTINCT player_api_id AS key FROM player WHERE player_api_id IS NOT NULL) k ON k.key = r.ref
WHERE r.ref IS NOT NULL
UNION ALL
SELECT 'player_attributes.player_api_id' AS relation, CAST(count(*) AS BIGINT) AS checked,
       CAST(count(*) FILTER (WHERE k.key IS NULL) AS BIGINT) AS missing,
       CAST(count(DISTINCT r.ref) FILTER (WHERE k.key IS NULL) AS BIGINT) AS distinct_missing
FROM (SELECT player_api_id AS ref FROM player_attributes) r LEFT JOIN (SELECT DISTINCT player_api_id AS key FROM player WHERE player_api_id IS NOT NULL) k ON k.key = r.ref
WHERE r.ref IS NOT NULL
