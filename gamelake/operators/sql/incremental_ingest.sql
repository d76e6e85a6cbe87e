WITH li AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY username ORDER BY fetched_at DESC, index_id DESC) AS rk
                           FROM player_archives) WHERE rk = 1),
e AS (SELECT username, unnest(archives) AS url FROM li),
lm0 AS (SELECT DISTINCT username,
         TRY_CAST(CASE WHEN regexp_matches(split_part(rtrim(url, '/'), '/', -2), '^[0-9]+$') THEN split_part(rtrim(url, '/'), '/', -2) END AS INT) AS year,
         TRY_CAST(CASE WHEN regexp_matches(split_part(rtrim(url, '/'), '/', -1), '^[0-9]+$') THEN split_part(rtrim(url, '/'), '/', -1) END AS INT) AS month
       FROM e WHERE url IS NOT NULL),
lm AS (SELECT * FROM lm0 WHERE year IS NOT NULL AND month IS NOT NULL),
pend AS (SELECT username, year, month FROM lm
  WHERE (year = 2025 AND month = 2) OR NOT EXISTS (
    SELECT 1 FROM fetch_log f WHERE f.username = lm.username AND f.year = lm.year AND f.month = lm.month))
,
okf AS (SELECT f.* FROM archive_fetches f JOIN pend p USING (username, year, month)
        WHERE http_status = 200 AND corrupt_record IS NULL AND fetched_at <= TIMESTAMPTZ '2025-02-25 00:00:00+00'),
r AS (SELECT g.*, f.fetched_at AS landed_at, split_part(rtrim(coalesce(url, ''), '/'), '/', -1) AS game_id
      FROM archive_games g JOIN okf f ON f.fetch_id = g.fetch_id
      WHERE g.time_class IN ('rapid','blitz') AND g.end_time IS NOT NULL AND g.white IS NOT NULL AND NOT (g.white.username IS NULL AND g.white.rating IS NULL AND g.white.result IS NULL AND g.white.uuid IS NULL) AND g.black IS NOT NULL AND NOT (g.black.username IS NULL AND g.black.rating IS NULL AND g.black.result IS NULL AND g.black.uuid IS NULL)),
inc AS (SELECT game_id, arg_max(username, (landed_at, position, username)) AS username,
               arg_max(end_time, (landed_at, position, username)) AS end_time FROM r GROUP BY game_id),
st AS (SELECT game_id, arg_max(username, (end_time, username, my_rating)) AS username,
              arg_max(end_time, (end_time, username, my_rating)) AS end_time FROM stored_games GROUP BY game_id)
SELECT coalesce(i.game_id, s.game_id) AS game_id, coalesce(i.username, s.username) AS username,
       coalesce(i.end_time, s.end_time) AS end_time, CASE WHEN i.game_id IS NOT NULL THEN 'new' ELSE 'stored' END AS source
FROM inc i FULL OUTER JOIN st s ON i.game_id = s.game_id
