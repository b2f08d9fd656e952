-- Yellow and red cards per league-season from the card incident text (DuckDB dialect).
WITH i AS (SELECT league_id, season,
                  regexp_extract_all(card, '<incident>(.*?)</incident>', 1) AS inc
           FROM matches WHERE card IS NOT NULL),
k AS (SELECT league_id, season,
             len(list_filter(inc, lambda b: regexp_extract(b, '<kind>(.*?)</kind>', 1) = 'y')) AS y,
             len(list_filter(inc, lambda b: regexp_extract(b, '<kind>(.*?)</kind>', 1) IN ('r', 'y2'))) AS r
      FROM i)
SELECT league_id, season, CAST(count(*) AS BIGINT) AS matches,
       CAST(sum(y) AS BIGINT) AS yellow_cards, CAST(sum(r) AS BIGINT) AS red_cards,
       (sum(y) + sum(r)) / count(*) AS cards_per_match
FROM k GROUP BY league_id, season
