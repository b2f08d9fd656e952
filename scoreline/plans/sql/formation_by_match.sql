-- Formation of each side with a complete line-up (DuckDB dialect).
WITH y AS (
  SELECT id, 'home' AS side, [home_player_Y2, home_player_Y3, home_player_Y4, home_player_Y5, home_player_Y6, home_player_Y7, home_player_Y8, home_player_Y9, home_player_Y10, home_player_Y11] AS ys, home_player_Y1 AS y1 FROM matches
  UNION ALL
  SELECT id, 'away', [away_player_Y2, away_player_Y3, away_player_Y4, away_player_Y5, away_player_Y6, away_player_Y7, away_player_Y8, away_player_Y9, away_player_Y10, away_player_Y11], away_player_Y1 FROM matches)
SELECT id, side, array_to_string(list_transform(list_sort(list_distinct(ys)), lambda v: CAST(len(list_filter(ys, lambda q: q = v)) AS VARCHAR)), '-') AS formation
FROM y WHERE y1 IS NOT NULL AND len(list_filter(ys, lambda q: q IS NULL)) = 0 AND len(ys) = 10 AND list_count(ys) = 10
