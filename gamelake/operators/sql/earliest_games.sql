SELECT game_id, username, end_time, end_datetime, result FROM stored_games
ORDER BY end_time, game_id, username LIMIT 5
