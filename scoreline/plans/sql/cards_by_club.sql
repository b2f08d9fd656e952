-- Yellow and red cards per club and league-season from the card incident text (DuckDB dialect).
WITH s AS (SELECT league_id, season, home_team_api_id AS team_api_id, card FROM matches
           WHERE card IS NOT NULL AND league_id IS NOT NULL
           UNION ALL
           SELECT league_id, season, away_team_api_id, card FROM matches
           WHERE card IS NOT NULL AND league_id IS NOT NULL),
i AS (SELECT league_id, season, team_api_id,
             regexp_extract_all(card, '<incident>(.*?)</incident>', 1) AS inc
      FROM s WHERE team_api_id IS NOT NULL),
k AS (SELECT league_id, season, team_api_id,
             len(list_filter(inc, lambda b: regexp_extract(b, '<club>(.*?)</club>', 1) = CAST(team_api_id AS VARCHAR) AND regexp_extract(b, '<kind>(.*?)</kind>', 1) = 'y')) AS y,
             len(list_filter(inc, lambda b: regexp_extract(b, '<club>(.*?)</club>', 1) = CAST(team_api_id AS VARCHAR) AND regexp_extract(b, '<kind>(.*?)</kind>', 1) IN ('r', 'y2'))) AS r
      FROM i)
SELECT league_id, season, team_api_id, CAST(count(*) AS BIGINT) AS matches,
       CAST(sum(y) AS BIGINT) AS yellow_cards, CAST(sum(r) AS BIGINT) AS red_cards,
       (sum(y) + sum(r)) / count(*) AS cards_per_match
FROM k GROUP BY league_id, season, team_api_id
