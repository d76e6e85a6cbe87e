SELECT eco_code, count(*)::BIGINT AS n_games, count_if(result='win')/count(*) AS win_rate
FROM stored_games WHERE eco_code IS NOT NULL GROUP BY eco_code HAVING count(*) >= 10
ORDER BY win_rate DESC, eco_code LIMIT 5
