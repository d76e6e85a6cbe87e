WITH g AS (SELECT row_number() OVER () AS n, game_id, username, end_time, result FROM stored_games),
r AS (SELECT trim(lower(username)) AS player, day, recorded_at, source,
        CASE WHEN sleep_hours BETWEEN 0 AND 16 THEN sleep_hours END AS sleep_hours,
        CASE WHEN resting_hr BETWEEN 25 AND 220 THEN resting_hr END AS resting_hr,
        CASE WHEN steps BETWEEN 0 AND 200000 THEN steps END AS steps
      FROM daily_wellness WHERE epoch_us(recorded_at) >= epoch_us(day::TIMESTAMP)),
k AS (SELECT * FROM r WHERE coalesce(sleep_hours, resting_hr, steps) IS NOT NULL),
j AS (SELECT g.*, k.day, k.sleep_hours, k.resting_hr, k.steps,
        row_number() OVER (PARTITION BY n ORDER BY day DESC NULLS LAST, recorded_at DESC, source ASC NULLS LAST,
                           sleep_hours DESC NULLS LAST, resting_hr DESC NULLS LAST, steps DESC NULLS LAST) AS rk
      FROM g LEFT JOIN k ON k.player = trim(lower(g.username)) AND epoch_us(k.recorded_at) <= g.end_time * 1000000)
SELECT game_id, username, end_time, result, day AS report_day,
       date_diff('day', day, make_timestamp(end_time * 1000000)::DATE)::INT AS days_before, sleep_hours, resting_hr, steps
FROM j WHERE rk = 1
