WITH r AS (SELECT rtrim(url, '/') AS u, fetch_id, position, end_time, time_class FROM archive_games
           WHERE url IS NOT NULL AND end_time IS NOT NULL),
f AS (SELECT u, arg_min_null(end_time, (fetch_id, position)) AS end_time,
             arg_min_null(time_class, (fetch_id, position)) AS time_class
      FROM r GROUP BY u)
SELECT make_timestamp(end_time*1000000)::DATE AS day, time_class, count(*)::BIGINT AS n_games FROM f GROUP BY ALL
