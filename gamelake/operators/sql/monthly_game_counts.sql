SELECT username, strftime(make_timestamp(end_time*1000000), '%Y-%m') AS month, count(*)::BIGINT AS n_games,
       count_if(result='win')::BIGINT AS wins, count_if(result='loss')::BIGINT AS losses,
       count_if(result='draw')::BIGINT AS draws, count_if(result='win')/count(*) AS win_rate
FROM stored_games GROUP BY ALL
