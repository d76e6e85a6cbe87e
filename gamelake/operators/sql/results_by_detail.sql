SELECT time_class, result_detail, count(*)::BIGINT AS n_games,
       count(*) / sum(count(*)) OVER (PARTITION BY time_class) AS share
FROM stored_games GROUP BY time_class, result_detail
