WITH RECURSIVE g AS (SELECT lower(username) AS p, lower(opponent) AS o, result FROM stored_games WHERE opponent <> ''),
e AS (SELECT DISTINCT CASE WHEN result = 'win' THEN p ELSE o END AS winner, CASE WHEN result = 'win' THEN o ELSE p END AS loser
      FROM g WHERE result IN ('win', 'loss')),
r AS (SELECT DISTINCT 'queenside_castler' AS player, 0 AS far FROM g WHERE 'queenside_castler' IN (p, o)
      UNION SELECT e.winner, r.far + 1 FROM r JOIN e ON e.loser = r.player WHERE r.far < 25),
d AS (SELECT player, min(far) AS wins_away FROM r GROUP BY player)
SELECT d.player, d.wins_away, min(n.player) AS next_player
FROM d LEFT JOIN e ON e.winner = d.player LEFT JOIN d n ON n.player = e.loser AND n.wins_away = d.wins_away - 1
GROUP BY ALL
