SELECT * EXCLUDE (pgn) FROM stored_games
WHERE username='queenside_castler' AND time_class='rapid' AND color='white' AND result='win'
ORDER BY end_time, game_id
