SELECT DISTINCT fetch_id, position, split_part(rtrim(coalesce(url, ''), '/'), '/', -1) AS game_id FROM archive_games
