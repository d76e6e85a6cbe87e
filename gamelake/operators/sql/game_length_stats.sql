SELECT time_class, result, count(*)::BIGINT AS n_games, avg(num_moves::DOUBLE) AS avg_moves,
       quantile_disc(num_moves, 0.5)::INT AS median_moves, max(num_moves) AS max_moves
FROM stored_games WHERE num_moves > 0 GROUP BY ALL
