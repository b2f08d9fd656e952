-- First token of every match date (DuckDB dialect).
SELECT id, date, CASE WHEN date IS NULL THEN NULL ELSE coalesce(regexp_extract(date, '\S+', 0), '') END AS day_text FROM matches
