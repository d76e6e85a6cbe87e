WITH d AS (
WITH g AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY username, game_id ORDER BY my_rating DESC, end_time DESC, time_class) AS rk
    FROM stored_games WHERE game_id <> '' AND my_rating <> 0) WHERE rk = 1)
SELECT username, game_id, time_class, end_time, my_rating,
       lag(my_rating) OVER w AS prev_rating, my_rating - lag(my_rating) OVER w AS delta
FROM g WINDOW w AS (PARTITION BY username, time_class ORDER BY end_time, game_id)
),
w AS (SELECT DISTINCT * FROM daily_wellness),
sl AS (SELECT player, day, sleep_hours FROM (
        SELECT *, row_number() OVER (PARTITION BY player, day ORDER BY recorded_at DESC, source ASC NULLS LAST) AS rk
        FROM (SELECT lower(username) AS player, day, sleep_hours, recorded_at, source FROM w
              WHERE sleep_hours BETWEEN 0 AND 16)) WHERE rk = 1),
pd AS (SELECT lower(username) AS player, make_timestamp(end_time*1000000)::DATE AS day,
              sum(delta) AS change, count(*) AS n FROM d WHERE delta IS NOT NULL GROUP BY ALL)
SELECT least(greatest(floor(sleep_hours), 4), 10)::INT AS sleep_band, count(*)::BIGINT AS n_days,
       sum(n)::BIGINT AS n_games, avg(change) AS avg_daily_change, avg(change / n) AS avg_change_per_game
FROM pd JOIN sl USING (player, day) GROUP BY ALL
