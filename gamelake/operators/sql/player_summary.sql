SELECT username, count(*)::BIGINT AS total_games, count_if(result='win')::BIGINT AS wins,
       count_if(result='loss')::BIGINT AS losses, count_if(result='draw')::BIGINT AS draws,
       count_if(result='win')/count(*) AS win_rate,
       arg_min(end_datetime, (end_time, game_id)) AS first_game,
       arg_max(end_datetime, (end_time, game_id)) AS last_game,
       coalesce(avg(my_accuracy::DOUBLE), 0) AS avg_my_accuracy,
       count(DISTINCT time_class)::BIGINT AS n_classes
FROM stored_games GROUP BY username
