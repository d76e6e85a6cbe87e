SELECT DISTINCT fetch_id, position, username, end_time FROM archive_games
WHERE white IS NOT NULL AND NOT (white.username IS NULL AND white.rating IS NULL AND white.result IS NULL AND white.uuid IS NULL) AND black IS NOT NULL AND NOT (black.username IS NULL AND black.rating IS NULL AND black.result IS NULL AND black.uuid IS NULL) AND end_time IS NOT NULL
