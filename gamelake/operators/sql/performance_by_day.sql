SELECT day_of_week, count(*)::BIGINT AS n_games,
       count_if(result='win')::BIGINT AS wins, count_if(result='loss')::BIGINT AS losses,
       count_if(result='draw')::BIGINT AS draws, count_if(result='win')/count(*) AS win_rate,
       ['Mon','Tue','Wed','Thu','Fri','Sat','Sun'][day_of_week+1] AS day_name
FROM stored_games GROUP BY day_of_week ORDER BY day_of_week
