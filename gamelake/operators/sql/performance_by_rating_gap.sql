SELECT time_class, (floor((opponent_rating - my_rating)/100.0)*100)::INT AS band, count(*)::BIGINT AS n_games,
       count_if(result='win')/count(*) AS win_rate, count_if(result='draw')/count(*) AS draw_rate,
       count_if(result='loss')/count(*) AS loss_rate
FROM stored_games WHERE my_rating <> 0 AND opponent_rating <> 0 GROUP BY ALL
