-- Every club after each stage of the 2015 seasons, the table that several statements read
-- (DuckDB dialect, tables as views). A club wins where it has the name of the winner.
WITH m AS (
  SELECT m.id, m.league_id, m.season, m.stage, m.date, m.home_team_goal AS hg,
         m.away_team_goal AS ag,
         (SELECT min(l.name) FROM league l WHERE l.id = m.league_id) AS league_name,
         (SELECT min(t.team_long_name) FROM team t
           WHERE t.team_api_id = m.home_team_api_id) AS home_team,
         (SELECT min(t.team_long_name) FROM team t
           WHERE t.team_api_id = m.away_team_api_id) AS away_team
  FROM matches m
  WHERE starts_with(m.season, '2015')
), d AS (
  SELECT *, make_date(CAST(split_part(split_part(trim(date), ' ', 1), '-', 1) AS INT),
                      CAST(split_part(split_part(trim(date), ' ', 1), '-', 2) AS INT),
                      CAST(split_part(split_part(trim(date), ' ', 1), '-', 3) AS INT)) AS day
  FROM m
), s AS (
  SELECT id, league_id, league_name, season, stage, day, home_team, away_team, hg, ag,
         0 AS side, home_team AS team FROM d
  UNION ALL
  SELECT id, league_id, league_name, season, stage, day, home_team, away_team, hg, ag,
         1 AS side, away_team AS team FROM d
), w AS (
  SELECT *, CASE WHEN hg > ag THEN home_team WHEN ag > hg THEN away_team END AS winner,
         CASE team WHEN home_team THEN hg ELSE ag END AS scored, CASE team WHEN home_team THEN ag ELSE hg END AS conceded
  FROM s
), r AS (
  SELECT league_id, league_name, season, stage, team,
         count(*) OVER upto AS played,
         count(*) FILTER (winner = team) OVER upto AS W,
         count(*) FILTER (winner IS NULL) OVER upto AS D,
         CAST(sum(scored) OVER upto AS BIGINT) AS GF,
         CAST(sum(conceded) OVER upto AS BIGINT) AS GA
  FROM w
  WINDOW upto AS (PARTITION BY league_id, season, team ORDER BY day, home_team, side, id ROWS UNBOUNDED PRECEDING)
), t AS (
  SELECT league_id, league_name, season, stage, team AS team_name_stats, W, D, played - W - D AS L, GF, GA, GF - GA AS GD,
         3 * W + D AS cum_points
  FROM r
)
SELECT league_id, league_name, season, stage,
       CAST(rank() OVER (PARTITION BY league_id, season, stage ORDER BY cum_points * 10000 + GD * 50 + GF DESC) AS BIGINT)
         AS table_position,
       team_name_stats, W, D, L, GF, GA, GD, cum_points
FROM t
