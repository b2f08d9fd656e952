-- Exact distinct starters per league-season; the estimate must stay within 5% (DuckDB dialect).
WITH l AS (SELECT id, league_id, season, CAST(try_strptime(split_part(trim(date), ' ', 1), '%Y-%m-%d') AS DATE) AS day, 'home' AS side, 1 AS slot, home_player_1 AS player_api_id, home_player_X1 AS x, home_player_Y1 AS y, home_team_api_id AS team_api_id FROM matches WHERE home_player_1 IS NOT NULL
  UNION ALL SELECT id, league_id, season, CAST(try_strptime(split_part(trim(date), ' ', 1), '%Y-%m-%d') AS DATE) AS day, 'home' AS side, 2 AS slot, home_player_2 AS player_api_id, home_player_X2 AS x, home_player_Y2 AS y, home_team_api_id AS team_api_id FROM matches WHERE home_player_2 IS NOT NULL
  UNION ALL SELECT id, league_id, season, CAST(try_strptime(split_part(trim(date), ' ', 1), '%Y-%m-%d') AS DATE) AS day, 'home' AS side, 3 AS slot, home_player_3 AS player_api_id, home_player_X3 AS x, home_player_Y3 AS y, home_team_api_id AS team_api_id FROM matches WHERE home_player_3 IS NOT NULL
  UNION ALL SELECT id, league_id, season, CAST(try_strptime(split_part(trim(date), ' ', 1), '%Y-%m-%d') AS DATE) AS day, 'home' AS side, 4 AS slot, home_player_4 AS player_api_id, home_player_X4 AS x, home_player_Y4 AS y, home_team_api_id AS team_api_id FROM matches WHERE home_player_4 IS NOT NULL
  UNION ALL SELECT id, league_id, season, CAST(try_strptime(split_part(trim(date), ' ', 1), '%Y-%m-%d') AS DATE) AS day, 'home' AS side, 5 AS slot, home_player_5 AS player_api_id, home_player_X5 AS x, home_player_Y5 AS y, home_team_api_id AS team_api_id FROM matches WHERE home_player_5 IS NOT NULL
  UNION ALL SELECT id, league_id, season, CAST(try_strptime(split_part(trim(date), ' ', 1), '%Y-%m-%d') AS DATE) AS day, 'home' AS side, 6 AS slot, home_player_6 AS player_api_id, home_player_X6 AS x, home_player_Y6 AS y, home_team_api_id AS team_api_id FROM matches WHERE home_player_6 IS NOT NULL
  UNION ALL SELECT id, league_id, season, CAST(try_strptime(split_part(trim(date), ' ', 1), '%Y-%m-%d') AS DATE) AS day, 'home' AS side, 7 AS slot, home_player_7 AS player_api_id, home_player_X7 AS x, home_player_Y7 AS y, home_team_api_id AS team_api_id FROM matches WHERE home_player_7 IS NOT NULL
  UNION ALL SELECT id, league_id, season, CAST(try_strptime(split_part(trim(date), ' ', 1), '%Y-%m-%d') AS DATE) AS day, 'home' AS side, 8 AS slot, home_player_8 AS player_api_id, home_player_X8 AS x, home_player_Y8 AS y, home_team_api_id AS team_api_id FROM matches WHERE home_player_8 IS NOT NULL
  UNION ALL SELECT id, league_id, season, CAST(try_strptime(split_part(trim(date), ' ', 1), '%Y-%m-%d') AS DATE) AS day, 'home' AS side, 9 AS slot, home_player_9 AS player_api_id, home_player_X9 AS x, home_player_Y9 AS y, home_team_api_id AS team_api_id FROM matches WHERE home_player_9 IS NOT NULL
  UNION ALL SELECT id, league_id, season, CAST(try_strptime(split_part(trim(date), ' ', 1), '%Y-%m-%d') AS DATE) AS day, 'home' AS side, 10 AS slot, home_player_10 AS player_api_id, home_player_X10 AS x, home_player_Y10 AS y, home_team_api_id AS team_api_id FROM matches WHERE home_player_10 IS NOT NULL
  UNION ALL SELECT id, league_id, season, CAST(try_strptime(split_part(trim(date), ' ', 1), '%Y-%m-%d') AS DATE) AS day, 'home' AS side, 11 AS slot, home_player_11 AS player_api_id, home_player_X11 AS x, home_player_Y11 AS y, home_team_api_id AS team_api_id FROM matches WHERE home_player_11 IS NOT NULL
  UNION ALL SELECT id, league_id, season, CAST(try_strptime(split_part(trim(date), ' ', 1), '%Y-%m-%d') AS DATE) AS day, 'away' AS side, 1 AS slot, away_player_1 AS player_api_id, away_player_X1 AS x, away_player_Y1 AS y, away_team_api_id AS team_api_id FROM matches WHERE away_player_1 IS NOT NULL
  UNION ALL SELECT id, league_id, season, CAST(try_strptime(split_part(trim(date), ' ', 1), '%Y-%m-%d') AS DATE) AS day, 'away' AS side, 2 AS slot, away_player_2 AS player_api_id, away_player_X2 AS x, away_player_Y2 AS y, away_team_api_id AS team_api_id FROM matches WHERE away_player_2 IS NOT NULL
  UNION ALL SELECT id, league_id, season, CAST(try_strptime(split_part(trim(date), ' ', 1), '%Y-%m-%d') AS DATE) AS day, 'away' AS side, 3 AS slot, away_player_3 AS player_api_id, away_player_X3 AS x, away_player_Y3 AS y, away_team_api_id AS team_api_id FROM matches WHERE away_player_3 IS NOT NULL
  UNION ALL SELECT id, league_id, season, CAST(try_strptime(split_part(trim(date), ' ', 1), '%Y-%m-%d') AS DATE) AS day, 'away' AS side, 4 AS slot, away_player_4 AS player_api_id, away_player_X4 AS x, away_player_Y4 AS y, away_team_api_id AS team_api_id FROM matches WHERE away_player_4 IS NOT NULL
  UNION ALL SELECT id, league_id, season, CAST(try_strptime(split_part(trim(date), ' ', 1), '%Y-%m-%d') AS DATE) AS day, 'away' AS side, 5 AS slot, away_player_5 AS player_api_id, away_player_X5 AS x, away_player_Y5 AS y, away_team_api_id AS team_api_id FROM matches WHERE away_player_5 IS NOT NULL
  UNION ALL SELECT id, league_id, season, CAST(try_strptime(split_part(trim(date), ' ', 1), '%Y-%m-%d') AS DATE) AS day, 'away' AS side, 6 AS slot, away_player_6 AS player_api_id, away_player_X6 AS x, away_player_Y6 AS y, away_team_api_id AS team_api_id FROM matches WHERE away_player_6 IS NOT NULL
  UNION ALL SELECT id, league_id, season, CAST(try_strptime(split_part(trim(date), ' ', 1), '%Y-%m-%d') AS DATE) AS day, 'away' AS side, 7 AS slot, away_player_7 AS player_api_id, away_player_X7 AS x, away_player_Y7 AS y, away_team_api_id AS team_api_id FROM matches WHERE away_player_7 IS NOT NULL
  UNION ALL SELECT id, league_id, season, CAST(try_strptime(split_part(trim(date), ' ', 1), '%Y-%m-%d') AS DATE) AS day, 'away' AS side, 8 AS slot, away_player_8 AS player_api_id, away_player_X8 AS x, away_player_Y8 AS y, away_team_api_id AS team_api_id FROM matches WHERE away_player_8 IS NOT NULL
  UNION ALL SELECT id, league_id, season, CAST(try_strptime(split_part(trim(date), ' ', 1), '%Y-%m-%d') AS DATE) AS day, 'away' AS side, 9 AS slot, away_player_9 AS player_api_id, away_player_X9 AS x, away_player_Y9 AS y, away_team_api_id AS team_api_id FROM matches WHERE away_player_9 IS NOT NULL
  UNION ALL SELECT id, league_id, season, CAST(try_strptime(split_part(trim(date), ' ', 1), '%Y-%m-%d') AS DATE) AS day, 'away' AS side, 10 AS slot, away_player_10 AS player_api_id, away_player_X10 AS x, away_player_Y10 AS y, away_team_api_id AS team_api_id FROM matches WHERE away_player_10 IS NOT NULL
  UNION ALL SELECT id, league_id, season, CAST(try_strptime(split_part(trim(date), ' ', 1), '%Y-%m-%d') AS DATE) AS day, 'away' AS side, 11 AS slot, away_player_11 AS player_api_id, away_player_X11 AS x, away_player_Y11 AS y, away_team_api_id AS team_api_id FROM matches WHERE away_player_11 IS NOT NULL)
SELECT league_id, season, CAST(count(DISTINCT player_api_id) AS BIGINT) AS players
FROM l GROUP BY league_id, season
