SELECT game_id, username, end_time, pgn, fen FROM stored_games WHERE time_class='blitz'
ORDER BY end_time, game_id
