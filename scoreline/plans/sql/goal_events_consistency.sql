-- Matches whose goal incidents disagree with the score (DuckDB dialect).
WITH m AS (SELECT id, league_id, season, CAST(len(regexp_extract_all(goal, '<incident>')) AS INT) AS text_goals,
                  CAST(home_team_goal + away_team_goal AS INT) AS score_goals
           FROM matches WHERE home_team_goal IS NOT NULL AND away_team_goal IS NOT NULL AND goal IS NOT NULL)
SELECT * FROM m WHERE text_goals <> score_goals
