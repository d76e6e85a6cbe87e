SELECT (floor(my_rating / 200.0) * 200)::INT AS band, eco_code, count(*)::BIGINT AS n_games,
       count_if(result='win')::BIGINT AS wins, count_if(result='loss')::BIGINT AS losses,
       count_if(result='draw')::BIGINT AS draws, count_if(result='win')/count(*) AS win_rate,
       (count_if(result='win') + 0.5*count_if(result='draw'))/count(*) AS score
FROM stored_games WHERE my_rating <> 0 AND eco_code IS NOT NULL
GROUP BY ALL HAVING count(*) >= 5
