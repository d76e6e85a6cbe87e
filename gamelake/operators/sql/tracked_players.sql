SELECT DISTINCT username FROM stored_games
