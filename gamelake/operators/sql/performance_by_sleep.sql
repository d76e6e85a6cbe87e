WITH w AS (SELECT DISTINCT * FROM daily_wellness),
sl AS (SELECT player, day, sleep_hours FROM (
        SELECT *, row_number() OVER (PARTITION BY player, day ORDER BY recorded_at DESC, source ASC NULLS LAST) AS rk
        FROM (SELECT lower(username) AS player, day, sleep_hours, recorded_at, source FROM w
              WHERE sleep_hours BETWEEN 0 AND 16)) WHERE rk = 1),
d AS (SELECT lower(username) AS player, make_timestamp(end_time*1000000)::DATE AS day, count(*) AS n,
             count_if(result='win') AS wins, count_if(result='draw') AS draws FROM stored_games GROUP BY ALL)

SELECT least(greatest(floor(sleep_hours), 4), 10)::INT AS sleep_band, sum(n)::BIGINT AS n_games,
       sum(wins)::BIGINT AS wins, sum(wins)/sum(n) AS win_rate
FROM d JOIN sl USING (player, day) GROUP BY ALL
