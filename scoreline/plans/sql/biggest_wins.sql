-- Matches with the widest winning margin of their league-season (DuckDB dialect).
WITH m AS (SELECT league_id, season, id, home_team_goal, away_team_goal,
                  CAST(abs(home_team_goal - away_team_goal) AS INT) AS margin
           FROM matches WHERE home_team_goal IS NOT NULL AND away_team_goal IS NOT NULL
             AND home_team_goal <> away_team_goal)
SELECT * FROM m WHERE margin = (SELECT max(margin) FROM m x WHERE x.league_id IS NOT DISTINCT FROM m.league_id AND x.season IS NOT DISTINCT FROM m.season)
