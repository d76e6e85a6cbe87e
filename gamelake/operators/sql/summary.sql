WITH c AS (SELECT time_class, count(*) AS n FROM stored_games GROUP BY time_class)
SELECT count(*)::BIGINT AS total_games, count_if(result='win')/count(*) AS win_rate,
       count_if(result='win')::BIGINT AS wins, count_if(result='loss')::BIGINT AS losses,
       count_if(result='draw')::BIGINT AS draws,
       arg_min(end_datetime, (end_time, game_id)) AS first_game,
       arg_max(end_datetime, (end_time, game_id)) AS last_game,
       list_sort(list_distinct(list(username))) AS usernames,
       (SELECT map_from_entries(list((time_class, n::BIGINT))) FROM c) AS games_by_type,
       coalesce(avg(my_accuracy::DOUBLE), 0) AS avg_my_accuracy
FROM stored_games
