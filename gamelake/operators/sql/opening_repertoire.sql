WITH p AS (
  SELECT username, color, eco_code, count(*)::BIGINT AS n_games, count_if(result='win')/count(*) AS win_rate
  FROM stored_games WHERE eco_code IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY username, color ORDER BY n_games DESC, eco_code) AS rk,
             n_games / sum(n_games) OVER (PARTITION BY username, color) AS share FROM p)
SELECT username, color, eco_code, n_games, win_rate, share FROM r WHERE rk = 1
