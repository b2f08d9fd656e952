-- The 50 artists with the most listeners, ties kept (DuckDB dialect).
WITH c AS (SELECT artist, count(DISTINCT userid) AS listeners, count(*) AS plays
           FROM staging_events WHERE page = 'NextSong' AND artist IS NOT NULL GROUP BY artist),
r AS (SELECT *, CAST(rank() OVER (ORDER BY listeners DESC) AS INT) AS rank FROM c)
SELECT artist, CAST(listeners AS BIGINT) AS listeners, CAST(plays AS BIGINT) AS plays, rank
FROM r WHERE rank <= 50
