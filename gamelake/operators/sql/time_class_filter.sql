SELECT time_class, count(*)::BIGINT AS n_rows FROM (SELECT DISTINCT fetch_id, position, time_class FROM archive_games
WHERE time_class IN ('rapid','blitz')) GROUP BY time_class
