-- The match table as stored (DuckDB dialect).
SELECT * FROM matches
