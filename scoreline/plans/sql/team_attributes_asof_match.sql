-- Each side's team style snapshot valid on the match day (DuckDB dialect).
WITH m AS (SELECT id, CAST(try_strptime(split_part(trim(date), ' ', 1), '%Y-%m-%d') AS DATE) AS day, 'home' AS side, home_team_api_id AS team_api_id FROM matches
           UNION ALL SELECT id, CAST(try_strptime(split_part(trim(date), ' ', 1), '%Y-%m-%d') AS DATE), 'away', away_team_api_id FROM matches),
t AS (SELECT *, CAST(try_strptime(split_part(trim(date), ' ', 1), '%Y-%m-%d') AS DATE) AS tday FROM team_attributes),
c AS (SELECT m.id, m.side, m.team_api_id, t.id AS attributes_id, t.buildUpPlaySpeed, t.chanceCreationShooting, t.defencePressure,
             row_number() OVER (PARTITION BY m.id, m.side ORDER BY t.tday DESC, t.id DESC) AS rn
      FROM m LEFT JOIN t ON t.team_api_id = m.team_api_id AND t.tday <= m.day)
SELECT id, side, team_api_id, attributes_id, buildUpPlaySpeed, chanceCreationShooting, defencePressure FROM c WHERE rn = 1
