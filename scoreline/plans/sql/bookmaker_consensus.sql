-- Mean odds across pricing bookmakers per match (DuckDB dialect).
WITH o AS (SELECT id, season, home_team_goal, away_team_goal, 'B365' AS bookmaker, CAST(B365H AS DOUBLE) AS h, CAST(B365D AS DOUBLE) AS d, CAST(B365A AS DOUBLE) AS a FROM matches WHERE B365H IS NOT NULL AND B365D IS NOT NULL AND B365A IS NOT NULL
  UNION ALL SELECT id, season, home_team_goal, away_team_goal, 'BW' AS bookmaker, CAST(BWH AS DOUBLE) AS h, CAST(BWD AS DOUBLE) AS d, CAST(BWA AS DOUBLE) AS a FROM matches WHERE BWH IS NOT NULL AND BWD IS NOT NULL AND BWA IS NOT NULL
  UNION ALL SELECT id, season, home_team_goal, away_team_goal, 'IW' AS bookmaker, CAST(IWH AS DOUBLE) AS h, CAST(IWD AS DOUBLE) AS d, CAST(IWA AS DOUBLE) AS a FROM matches WHERE IWH IS NOT NULL AND IWD IS NOT NULL AND IWA IS NOT NULL
  UNION ALL SELECT id, season, home_team_goal, away_team_goal, 'LB' AS bookmaker, CAST(LBH AS DOUBLE) AS h, CAST(LBD AS DOUBLE) AS d, CAST(LBA AS DOUBLE) AS a FROM matches WHERE LBH IS NOT NULL AND LBD IS NOT NULL AND LBA IS NOT NULL
  UNION ALL SELECT id, season, home_team_goal, away_team_goal, 'PS' AS bookmaker, CAST(PSH AS DOUBLE) AS h, CAST(PSD AS DOUBLE) AS d, CAST(PSA AS DOUBLE) AS a FROM matches WHERE PSH IS NOT NULL AND PSD IS NOT NULL AND PSA IS NOT NULL
  UNION ALL SELECT id, season, home_team_goal, away_team_goal, 'WH' AS bookmaker, CAST(WHH AS DOUBLE) AS h, CAST(WHD AS DOUBLE) AS d, CAST(WHA AS DOUBLE) AS a FROM matches WHERE WHH IS NOT NULL AND WHD IS NOT NULL AND WHA IS NOT NULL
  UNION ALL SELECT id, season, home_team_goal, away_team_goal, 'SJ' AS bookmaker, CAST(SJH AS DOUBLE) AS h, CAST(SJD AS DOUBLE) AS d, CAST(SJA AS DOUBLE) AS a FROM matches WHERE SJH IS NOT NULL AND SJD IS NOT NULL AND SJA IS NOT NULL
  UNION ALL SELECT id, season, home_team_goal, away_team_goal, 'VC' AS bookmaker, CAST(VCH AS DOUBLE) AS h, CAST(VCD AS DOUBLE) AS d, CAST(VCA AS DOUBLE) AS a FROM matches WHERE VCH IS NOT NULL AND VCD IS NOT NULL AND VCA IS NOT NULL
  UNION ALL SELECT id, season, home_team_goal, away_team_goal, 'GB' AS bookmaker, CAST(GBH AS DOUBLE) AS h, CAST(GBD AS DOUBLE) AS d, CAST(GBA AS DOUBLE) AS a FROM matches WHERE GBH IS NOT NULL AND GBD IS NOT NULL AND GBA IS NOT NULL
  UNION ALL SELECT id, season, home_team_goal, away_team_goal, 'BS' AS bookmaker, CAST(BSH AS DOUBLE) AS h, CAST(BSD AS DOUBLE) AS d, CAST(BSA AS DOUBLE) AS a FROM matches WHERE BSH IS NOT NULL AND BSD IS NOT NULL AND BSA IS NOT NULL)
SELECT id, CAST(count(*) AS INT) AS bookmakers, avg(h) AS mean_home, avg(d) AS mean_draw, avg(a) AS mean_away
FROM o GROUP BY id
