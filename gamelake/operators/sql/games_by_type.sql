SELECT time_class, count(*)::BIGINT AS n_games FROM stored_games GROUP BY time_class
ORDER BY n_games DESC, time_class
