-- Mean overall rating by age on the snapshot day, per snapshot year (DuckDB dialect).
WITH b AS (SELECT player_api_id, min(birthday) AS birthday FROM player
           WHERE player_api_id IS NOT NULL GROUP BY player_api_id),
s AS (SELECT a.player_api_id, a.overall_rating,
             CAST(try_strptime(split_part(trim(a.date), ' ', 1), '%Y-%m-%d') AS DATE) AS day,
             CAST(try_strptime(split_part(trim(b.birthday), ' ', 1), '%Y-%m-%d') AS DATE) AS birth
      FROM player_attributes a JOIN b ON a.player_api_id = b.player_api_id
      WHERE a.overall_rating IS NOT NULL),
g AS (SELECT CAST(year(day) AS INT) AS year,
             CAST(year(day) - year(birth)
                  - CASE WHEN month(day) * 100 + day(day) < month(birth) * 100 + day(birth) THEN 1 ELSE 0 END AS INT) AS age,
             player_api_id, overall_rating
      FROM s WHERE day IS NOT NULL AND birth IS NOT NULL)
SELECT year, age, CAST(count(*) AS BIGINT) AS snapshots,
       CAST(count(DISTINCT player_api_id) AS BIGINT) AS players, avg(overall_rating) AS mean_rating
FROM g GROUP BY year, age
