-- Points won against the points that the mean odds promised (DuckDB dialect).
WITH o AS (
  SELECT id, CAST(B365H AS DOUBLE) AS h, CAST(B365D AS DOUBLE) AS d, CAST(B365A AS DOUBLE) AS a FROM matches
  UNION ALL SELECT id, CAST(BWH AS DOUBLE) AS h, CAST(BWD AS DOUBLE) AS d, CAST(BWA AS DOUBLE) AS a FROM matches
  UNION ALL SELECT id, CAST(IWH AS DOUBLE) AS h, CAST(IWD AS DOUBLE) AS d, CAST(IWA AS DOUBLE) AS a FROM matches
  UNION ALL SELECT id, CAST(LBH AS DOUBLE) AS h, CAST(LBD AS DOUBLE) AS d, CAST(LBA AS DOUBLE) AS a FROM matches
  UNION ALL SELECT id, CAST(PSH AS DOUBLE) AS h, CAST(PSD AS DOUBLE) AS d, CAST(PSA AS DOUBLE) AS a FROM matches
  UNION ALL SELECT id, CAST(WHH AS DOUBLE) AS h, CAST(WHD AS DOUBLE) AS d, CAST(WHA AS DOUBLE) AS a FROM matches
  UNION ALL SELECT id, CAST(SJH AS DOUBLE) AS h, CAST(SJD AS DOUBLE) AS d, CAST(SJA AS DOUBLE) AS a FROM matches
  UNION ALL SELECT id, CAST(VCH AS DOUBLE) AS h, CAST(VCD AS DOUBLE) AS d, CAST(VCA AS DOUBLE) AS a FROM matches
  UNION ALL SELECT id, CAST(GBH AS DOUBLE) AS h, CAST(GBD AS DOUBLE) AS d, CAST(GBA AS DOUBLE) AS a FROM matches
  UNION ALL SELECT id, CAST(BSH AS DOUBLE) AS h, CAST(BSD AS DOUBLE) AS d, CAST(BSA AS DOUBLE) AS a FROM matches
), p AS (
  SELECT id, avg(1 / h / (1 / h + 1 / d + 1 / a)) AS p_home, avg(1 / d / (1 / h + 1 / d + 1 / a)) AS p_draw,
         avg(1 / a / (1 / h + 1 / d + 1 / a)) AS p_away
  FROM o WHERE h > 0 AND d > 0 AND a > 0 GROUP BY id
), s AS (
  SELECT league_id, season, home_team_api_id AS team_api_id, sign(home_team_goal - away_team_goal) AS won, p_home AS p, p_draw
  FROM matches JOIN p USING (id) WHERE home_team_goal IS NOT NULL AND away_team_goal IS NOT NULL
  UNION ALL
  SELECT league_id, season, away_team_api_id, sign(away_team_goal - home_team_goal), p_away, p_draw
  FROM matches JOIN p USING (id) WHERE home_team_goal IS NOT NULL AND away_team_goal IS NOT NULL
)
SELECT league_id, season, team_api_id, count(*) AS matches,
       CAST(sum(CASE won WHEN 1 THEN 3 WHEN 0 THEN 1 ELSE 0 END) AS BIGINT) AS points, sum(3 * p + p_draw) AS expected_points
FROM s GROUP BY ALL
