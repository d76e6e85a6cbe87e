SELECT arg_min(end_datetime, (end_time, game_id)) AS first_game,
       arg_max(end_datetime, (end_time, game_id)) AS last_game
FROM stored_games
