-- Scoring summary per league-season (DuckDB dialect).
SELECT league_id, season, CAST(count(*) AS BIGINT) AS matches,
       CAST(sum(home_team_goal + away_team_goal) AS BIGINT) AS goals,
       sum(home_team_goal + away_team_goal) / count(*) AS goals_per_match,
       CAST(count(*) FILTER (WHERE home_team_goal = 0) + count(*) FILTER (WHERE away_team_goal = 0) AS BIGINT) AS clean_sheets,
       CAST(count(*) FILTER (WHERE home_team_goal = 0 AND away_team_goal = 0) AS BIGINT) AS goalless,
       CAST(max(home_team_goal + away_team_goal) AS INT) AS max_total_goals
FROM matches WHERE home_team_goal IS NOT NULL AND away_team_goal IS NOT NULL
GROUP BY league_id, season
