SELECT eco_code, count(*)::BIGINT AS n_games, count_if(result='win')::BIGINT AS wins,
       count_if(result='win')/count(*) AS win_rate
FROM stored_games WHERE eco_code IS NOT NULL GROUP BY eco_code HAVING count(*) >= 5
ORDER BY n_games DESC, eco_code LIMIT 10
