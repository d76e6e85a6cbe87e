WITH p AS (
  SELECT username, lower(opponent) AS opponent, count(*)::BIGINT AS n_games,
         count_if(result='win')::BIGINT AS wins, count_if(result='loss')::BIGINT AS losses,
         count_if(result='draw')::BIGINT AS draws
  FROM stored_games WHERE opponent IS NOT NULL AND opponent <> '' GROUP BY ALL)
SELECT username, rank::INT AS rank, opponent, n_games, wins, losses, draws FROM (
  SELECT *, row_number() OVER (PARTITION BY username ORDER BY n_games DESC, opponent) AS rank FROM p)
WHERE rank <= 3
