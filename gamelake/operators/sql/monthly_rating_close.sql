SELECT username, time_class, strftime(make_timestamp(end_time*1000000), '%Y-%m') AS month,
       arg_max(my_rating, (end_time, game_id)) FILTER (WHERE my_rating <> 0) AS close_rating,
       max(my_rating) FILTER (WHERE my_rating <> 0) AS high,
       min(my_rating) FILTER (WHERE my_rating <> 0) AS low,
       count(*)::BIGINT AS n_games
FROM stored_games GROUP BY ALL HAVING count_if(my_rating <> 0) > 0
