WITH a AS (SELECT color, game_id, result, regexp_replace(regexp_replace(pgn, '\[[^\]]*\]', ' ', 'g'), '\{[^}]*\}', ' ', 'g') AS x
           FROM stored_games WHERE game_id <> ''),
b AS (SELECT color, game_id, result, regexp_replace(regexp_replace(regexp_replace(regexp_replace(
        x, '\([^()]*\)', ' ', 'g'), '\([^()]*\)', ' ', 'g'), '\([^()]*\)', ' ', 'g'), '\([^()]*\)', ' ', 'g') AS x FROM a),
m AS (SELECT color, game_id, result, list_filter(list_transform(
        list_filter(string_split_regex(x, '\s+'), lambda w: w NOT IN ('1-0', '0-1', '1/2-1/2', '*') AND NOT starts_with(w, '$')),
        lambda w: regexp_replace(w, '^[0-9]*\.+', '')), lambda w: w <> '') AS moves FROM b),
k AS (SELECT *, unnest(range(1, len(moves) + 1)) AS ply FROM m),
l AS (SELECT color, game_id, result, ply, array_to_string(moves[1:ply], ' ') AS line FROM k)
SELECT color, line, ply::INT AS ply, count(DISTINCT game_id) AS n_games,
       count(DISTINCT CASE WHEN result = 'win' THEN game_id END) AS wins,
       count(DISTINCT CASE WHEN result = 'draw' THEN game_id END) AS draws,
       (count(DISTINCT CASE WHEN result = 'win' THEN game_id END) + 0.5 * count(DISTINCT CASE WHEN result = 'draw' THEN game_id END))
         / count(DISTINCT game_id) AS score
FROM l GROUP BY ALL HAVING count(DISTINCT game_id) >= 2
