SELECT day_of_week, hour_of_day, count(*)::BIGINT AS n_games, count_if(result='win')/count(*) AS win_rate
FROM stored_games GROUP BY ALL
