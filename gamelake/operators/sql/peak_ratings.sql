SELECT username, time_class, max(my_rating) AS peak_rating,
       arg_min(end_datetime, (-my_rating, end_time, game_id)) AS peak_at,
       arg_max(my_rating, (end_time, game_id)) AS latest_rating
FROM stored_games WHERE my_rating <> 0 GROUP BY ALL
