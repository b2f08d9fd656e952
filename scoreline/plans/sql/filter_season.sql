-- Matches of the 2015 seasons (DuckDB dialect).
SELECT * FROM matches WHERE starts_with(season, '2015')
