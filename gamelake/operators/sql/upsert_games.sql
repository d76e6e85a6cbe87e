WITH r AS (
  SELECT g.*, f.fetched_at AS landed_at, split_part(rtrim(coalesce(url, ''), '/'), '/', -1) AS game_id
  FROM archive_games g JOIN archive_fetches f ON f.fetch_id = g.fetch_id AND f.http_status = 200 AND corrupt_record IS NULL
  WHERE g.time_class IN ('rapid','blitz') AND g.end_time IS NOT NULL AND g.white IS NOT NULL AND NOT (g.white.username IS NULL AND g.white.rating IS NULL AND g.white.result IS NULL AND g.white.uuid IS NULL) AND g.black IS NOT NULL AND NOT (g.black.username IS NULL AND g.black.rating IS NULL AND g.black.result IS NULL AND g.black.uuid IS NULL)),
inc AS (SELECT game_id, arg_max(username, (landed_at, position, username)) AS username,
               arg_max(end_time, (landed_at, position, username)) AS end_time FROM r GROUP BY game_id),
st AS (SELECT game_id, arg_max(username, (end_time, username, my_rating)) AS username,
              arg_max(end_time, (end_time, username, my_rating)) AS end_time FROM stored_games GROUP BY game_id)
SELECT coalesce(i.game_id, s.game_id) AS game_id, coalesce(i.username, s.username) AS username,
       coalesce(i.end_time, s.end_time) AS end_time, (i.game_id IS NOT NULL AND s.game_id IS NOT NULL) AS replaced
FROM inc i FULL OUTER JOIN st s ON i.game_id = s.game_id
