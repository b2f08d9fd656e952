-- Leading scorers of every league-season from the goal incident text (DuckDB dialect).
WITH i AS (SELECT league_id, season,
                  unnest(regexp_extract_all(goal, '<incident>(.*?)</incident>', 1)) AS b
           FROM matches WHERE goal IS NOT NULL),
k AS (SELECT league_id, season,
             try_cast(regexp_extract(b, '<player>(.*?)</player>', 1) AS BIGINT) AS player_api_id,
             CASE WHEN b LIKE '%<kind>%' THEN regexp_extract(b, '<kind>(.*?)</kind>', 1) END AS kind
      FROM i),
g AS (SELECT league_id, season, player_api_id, CAST(count(*) AS BIGINT) AS goals,
             CAST(count(*) FILTER (WHERE kind = 'penalty') AS BIGINT) AS penalties,
             CAST(count(*) FILTER (WHERE kind = 'header') AS BIGINT) AS headers
      FROM k WHERE player_api_id IS NOT NULL AND kind IS DISTINCT FROM 'owngoal'
      GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY league_id, season ORDER BY goals DESC) AS INT) AS rank FROM g),
n AS (SELECT player_api_id, min(player_name) AS player_name FROM player
      WHERE player_api_id IS NOT NULL GROUP BY player_api_id)
SELECT r.league_id, r.season, r.player_api_id, n.player_name, r.goals, r.penalties, r.headers, r.rank
FROM r LEFT JOIN n USING (player_api_id) WHERE r.rank <= 10
