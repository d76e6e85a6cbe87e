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
okf AS (SELECT * FROM archive_fetches WHERE http_status = 200 AND corrupt_record IS NULL AND fetched_at <= TIMESTAMPTZ '2025-02-25 00:00:00+00'),
games AS (SELECT f.username, f.year, f.month, count(DISTINCT (g.fetch_id, g.position)) AS n
          FROM archive_games g JOIN okf f ON f.fetch_id = g.fetch_id
          WHERE g.time_class IN ('rapid','blitz') AND g.end_time IS NOT NULL AND g.white IS NOT NULL AND NOT (g.white.username IS NULL AND g.white.rating IS NULL AND g.white.result IS NULL AND g.white.uuid IS NULL) AND g.black IS NOT NULL AND NOT (g.black.username IS NULL AND g.black.rating IS NULL AND g.black.result IS NULL AND g.black.uuid IS NULL)
          GROUP BY ALL)
SELECT p.username, p.year, p.month,
       CASE WHEN EXISTS (SELECT 1 FROM okf o WHERE o.username = p.username AND o.year = p.year AND o.month = p.month)
            THEN 'loaded' ELSE 'failed' END AS status,
       CASE WHEN EXISTS (SELECT 1 FROM okf o WHERE o.username = p.username AND o.year = p.year AND o.month = p.month)
            THEN coalesce(g.n, 0) ELSE 0 END::BIGINT AS n_games
FROM pend p LEFT JOIN games g USING (username, year, month)
