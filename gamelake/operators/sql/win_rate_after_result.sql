WITH g AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY username, game_id ORDER BY end_time DESC, result ASC) AS rk
    FROM stored_games WHERE game_id <> '') WHERE rk = 1)
,
o AS (SELECT time_class, result, lag(result) OVER (PARTITION BY username ORDER BY end_time, game_id) AS prev FROM g)
SELECT time_class, prev AS previous_result, count(*)::BIGINT AS n_games, count_if(result='win')/count(*) AS win_rate
FROM o WHERE prev IS NOT NULL GROUP BY ALL
