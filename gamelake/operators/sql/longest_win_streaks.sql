WITH g AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY username, game_id ORDER BY end_time DESC, result ASC) AS rk
    FROM stored_games WHERE game_id <> '') WHERE rk = 1)
,
o AS (SELECT username, result, sum(CASE WHEN result <> 'win' THEN 1 ELSE 0 END)
        OVER (PARTITION BY username ORDER BY end_time, game_id ROWS UNBOUNDED PRECEDING) AS island FROM g),
runs AS (SELECT username, island, count(*) AS run FROM o WHERE result = 'win' GROUP BY ALL),
tot AS (SELECT username, sum(CASE WHEN result <> 'win' THEN 1 ELSE 0 END) AS last_island FROM g GROUP BY username)
SELECT t.username, coalesce(max(r.run), 0)::INT AS longest,
       coalesce(max(r.run) FILTER (WHERE r.island = t.last_island), 0)::INT AS current
FROM tot t LEFT JOIN runs r USING (username) GROUP BY t.username
