SELECT * FROM stored_games
