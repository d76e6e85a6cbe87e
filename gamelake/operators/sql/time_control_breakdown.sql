WITH p AS (
  SELECT time_class, time_control, result,
    CASE WHEN regexp_matches(time_control, '^[0-9]+/[0-9]+$') THEN NULL
         ELSE TRY_CAST(nullif(regexp_extract(time_control, '^([0-9]+)', 1), '') AS INT) END AS base_seconds,
    CASE WHEN regexp_matches(time_control, '^[0-9]+$') THEN 0
         WHEN regexp_matches(time_control, '^[0-9]+\+[0-9]+$') THEN TRY_CAST(regexp_extract(time_control, '\+([0-9]+)$', 1) AS INT)
         END AS increment_seconds,
    CASE WHEN regexp_matches(time_control, '^[0-9]+/[0-9]+$') THEN TRY_CAST(regexp_extract(time_control, '/([0-9]+)$', 1) AS INT)
         END AS seconds_per_move
  FROM stored_games)
SELECT time_class, time_control, base_seconds, increment_seconds, seconds_per_move,
       count(*)::BIGINT AS n_games, count_if(result='win')::BIGINT AS wins, count_if(result='loss')::BIGINT AS losses,
       count_if(result='draw')::BIGINT AS draws, count_if(result='win')/count(*) AS win_rate
FROM p GROUP BY ALL
