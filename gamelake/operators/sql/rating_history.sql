SELECT end_datetime, end_time, my_rating, color, result FROM stored_games WHERE time_class='rapid'
ORDER BY end_time, game_id
