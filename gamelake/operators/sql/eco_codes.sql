SELECT DISTINCT fetch_id, position, nullif(regexp_extract(eco, '/openings/([A-E][0-9]+)', 1), '') AS eco_code
FROM archive_games
