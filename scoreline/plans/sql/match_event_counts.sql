-- Cards per side from the card incident text (DuckDB dialect).
WITH i AS (SELECT id, home_team_api_id, away_team_api_id,
                  regexp_extract_all(card, '<incident>(.*?)</incident>', 1) AS inc
           FROM matches WHERE card IS NOT NULL)
SELECT id,
  CAST(len(list_filter(inc, lambda b: regexp_extract(b, '<club>(.*?)</club>', 1) = CAST(home_team_api_id AS VARCHAR) AND regexp_extract(b, '<kind>(.*?)</kind>', 1) = 'y')) AS INT) AS home_yellow,
  CAST(len(list_filter(inc, lambda b: regexp_extract(b, '<club>(.*?)</club>', 1) = CAST(away_team_api_id AS VARCHAR) AND regexp_extract(b, '<kind>(.*?)</kind>', 1) = 'y')) AS INT) AS away_yellow,
  CAST(len(list_filter(inc, lambda b: regexp_extract(b, '<club>(.*?)</club>', 1) = CAST(home_team_api_id AS VARCHAR) AND regexp_extract(b, '<kind>(.*?)</kind>', 1) IN ('r', 'y2'))) AS INT) AS home_red,
  CAST(len(list_filter(inc, lambda b: regexp_extract(b, '<club>(.*?)</club>', 1) = CAST(away_team_api_id AS VARCHAR) AND regexp_extract(b, '<kind>(.*?)</kind>', 1) IN ('r', 'y2'))) AS INT) AS away_red
FROM i
