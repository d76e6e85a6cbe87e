SELECT username, lower(opponent) AS opponent, count(*)::BIGINT AS n_games,
       count_if(result='win')::BIGINT AS wins, count_if(result='loss')::BIGINT AS losses,
       count_if(result='draw')::BIGINT AS draws,
       avg(opponent_rating - my_rating) FILTER (WHERE my_rating <> 0 AND opponent_rating <> 0) AS avg_rating_diff,
       max(end_time) AS last_played
FROM stored_games WHERE opponent IS NOT NULL GROUP BY ALL
