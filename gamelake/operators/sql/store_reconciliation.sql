WITH r AS (SELECT g.*, f.fetched_at AS landed_at, split_part(rtrim(coalesce(url, ''), '/'), '/', -1) AS game_id,
                  CASE WHEN coalesce(lower(g.white.username) = lower(g.username), false) THEN g.white.rating ELSE g.black.rating END AS rt
           FROM archive_games g JOIN archive_fetches f ON f.fetch_id = g.fetch_id AND f.http_status = 200 AND corrupt_record IS NULL WHERE g.url IS NOT NULL),
l AS (SELECT game_id, arg_max_null(end_time, (landed_at, position, username)) AS l_end,
             arg_max(coalesce(trunc(TRY_CAST(rt AS DOUBLE))::INT, 0), (landed_at, position, username)) AS l_rating
      FROM r GROUP BY game_id),
s AS (SELECT game_id, end_time, my_rating FROM stored_games WHERE game_id <> ''),
j AS (SELECT coalesce(l.game_id, s.game_id) AS game_id, l.game_id IS NOT NULL AS has_l, s.game_id IS NOT NULL AS has_s,
             coalesce(s.end_time IS DISTINCT FROM l.l_end OR s.my_rating IS DISTINCT FROM l.l_rating, true) AS diff
      FROM l FULL OUTER JOIN s ON l.game_id = s.game_id)
SELECT game_id, CASE WHEN NOT bool_or(has_s) THEN 'landed_only' WHEN NOT bool_or(has_l) THEN 'stored_only'
                     WHEN bool_or(diff) THEN 'changed' ELSE 'same' END AS state
FROM j GROUP BY game_id
