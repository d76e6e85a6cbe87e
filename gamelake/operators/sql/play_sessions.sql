WITH g AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY username, game_id ORDER BY end_time DESC, result ASC) AS rk
    FROM stored_games WHERE game_id <> '') WHERE rk = 1)
,
o AS (SELECT username, end_time, result,
        CASE WHEN lag(end_time) OVER w IS NULL OR end_time - lag(end_time) OVER w > 1800 THEN 1 ELSE 0 END AS s
      FROM g WINDOW w AS (PARTITION BY username ORDER BY end_time, game_id)),
n AS (SELECT *, sum(s) OVER (PARTITION BY username ORDER BY end_time ROWS UNBOUNDED PRECEDING) AS session_no FROM o)
SELECT username, session_no::INT AS session_no, min(end_time) AS start_time, max(end_time) AS end_time,
       count(*)::BIGINT AS n_games, (count_if(result='win') + 0.5*count_if(result='draw'))/count(*) AS score
FROM n GROUP BY username, session_no
