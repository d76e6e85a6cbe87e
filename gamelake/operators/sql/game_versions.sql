WITH r AS (SELECT g.*, f.fetched_at, coalesce(lower(white.username) = lower(g.username), false) AS w,
                  split_part(rtrim(url, '/'), '/', -1) AS game_id
           FROM archive_games g JOIN archive_fetches f USING (fetch_id)
           WHERE http_status = 200 AND corrupt_record IS NULL AND url IS NOT NULL AND end_time IS NOT NULL
             AND white IS NOT NULL AND NOT (white.username IS NULL AND white.rating IS NULL AND white.result IS NULL AND white.uuid IS NULL)
             AND black IS NOT NULL AND NOT (black.username IS NULL AND black.rating IS NULL AND black.result IS NULL AND black.uuid IS NULL)),
o AS (SELECT *, row_number() OVER (PARTITION BY username, game_id, fetch_id ORDER BY position DESC) AS rk,
        CASE WHEN w THEN white.result ELSE black.result END AS own FROM r),
v AS (SELECT username, game_id, fetch_id, fetched_at, end_time,
        CASE WHEN own = 'win' THEN 'win'
             WHEN own IN ('agreed','repetition','stalemate','insufficient','50move','timevsinsufficient','draw') THEN 'draw' ELSE 'loss' END AS result,
        coalesce(trunc(TRY_CAST(CASE WHEN w THEN white.rating ELSE black.rating END AS DOUBLE))::INT, 0) AS my_rating,
        coalesce(trunc(TRY_CAST(CASE WHEN w THEN black.rating ELSE white.rating END AS DOUBLE))::INT, 0) AS opponent_rating,
        (CASE WHEN w THEN accuracies.white ELSE accuracies.black END)::FLOAT AS my_accuracy,
        (CASE WHEN w THEN accuracies.black ELSE accuracies.white END)::FLOAT AS opponent_accuracy
      FROM o WHERE rk = 1),
t AS (SELECT *, row(end_time, result, my_rating, opponent_rating, my_accuracy, opponent_accuracy)::VARCHAR AS x FROM v),
c AS (SELECT *, lag(x) OVER (PARTITION BY username, game_id ORDER BY fetched_at, fetch_id) AS y FROM t)
SELECT username, game_id, row_number() OVER q::INT AS version, fetched_at AS valid_from, lead(fetched_at) OVER q AS valid_to,
       end_time, result, my_rating, opponent_rating, my_accuracy, opponent_accuracy
FROM c WHERE y IS NULL OR x <> y WINDOW q AS (PARTITION BY username, game_id ORDER BY fetched_at, fetch_id)
