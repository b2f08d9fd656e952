-- Distinct catalogue rows (DuckDB dialect).
SELECT DISTINCT * FROM staging_songs
