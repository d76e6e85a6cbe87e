SELECT game_id, username, end_datetime FROM stored_games
WHERE end_datetime >= '2024-02-01' AND end_datetime <= '2024-02-29Z' ORDER BY end_time, game_id
