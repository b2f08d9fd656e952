-- Matches and goals per stage of each league-season (DuckDB dialect).
SELECT league_id, season, stage, CAST(count(*) AS BIGINT) AS matches,
       CAST(sum(home_team_goal + away_team_goal) AS BIGINT) AS goals,
       sum(home_team_goal + away_team_goal) / count(*) AS mean_goals,
       CAST(sum(home_team_goal) AS BIGINT) AS home_goals
FROM matches WHERE home_team_goal IS NOT NULL AND away_team_goal IS NOT NULL AND stage IS NOT NULL
GROUP BY league_id, season, stage
