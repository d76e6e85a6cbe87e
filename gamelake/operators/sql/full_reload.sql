WITH r AS (
  SELECT DISTINCT ON (g.fetch_id, g.position) g.*, f.fetched_at AS landed_at, split_part(rtrim(coalesce(url, ''), '/'), '/', -1) AS game_id
  FROM archive_games g JOIN archive_fetches f ON f.fetch_id = g.fetch_id AND f.http_status = 200 AND corrupt_record IS NULL
  WHERE g.time_class IN ('rapid','blitz') AND g.end_time IS NOT NULL AND g.white IS NOT NULL AND NOT (g.white.username IS NULL AND g.white.rating IS NULL AND g.white.result IS NULL AND g.white.uuid IS NULL) AND g.black IS NOT NULL AND NOT (g.black.username IS NULL AND g.black.rating IS NULL AND g.black.result IS NULL AND g.black.uuid IS NULL))
SELECT game_id, arg_max(username, (landed_at, position, username)) AS username,
       arg_max(end_time, (landed_at, position, username)) AS end_time, count(*)::BIGINT AS n_copies
FROM r GROUP BY game_id
