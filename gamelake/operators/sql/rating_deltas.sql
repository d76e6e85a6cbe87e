WITH g AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY username, game_id ORDER BY my_rating DESC, end_time DESC, time_class) AS rk
    FROM stored_games WHERE game_id <> '' AND my_rating <> 0) WHERE rk = 1)
SELECT username, game_id, time_class, end_time, my_rating,
       lag(my_rating) OVER w AS prev_rating, my_rating - lag(my_rating) OVER w AS delta
FROM g WINDOW w AS (PARTITION BY username, time_class ORDER BY end_time, game_id)
