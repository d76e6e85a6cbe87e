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
p AS (SELECT *, coalesce(lower(white.username) = lower(username), false) AS w FROM r),
q AS (SELECT *, CASE WHEN w THEN white.result ELSE black.result END AS own FROM p),
inc AS (SELECT * FROM (SELECT game_id, username, end_time,
          CASE WHEN own = 'win' THEN 'win'
               WHEN own IN ('agreed','repetition','stalemate','insufficient','50move','timevsinsufficient','draw') THEN 'draw' ELSE 'loss' END AS result,
          row_number() OVER (PARTITION BY game_id ORDER BY landed_at DESC, position DESC, username DESC) AS rk FROM q) WHERE rk = 1),
st AS (SELECT game_id, username, end_time, result FROM (SELECT *, row_number() OVER (
          PARTITION BY game_id ORDER BY end_time DESC, username DESC, result DESC) AS rk FROM stored_games) WHERE rk = 1),
fin AS (SELECT game_id, username, end_time, result FROM inc UNION ALL SELECT * FROM st WHERE game_id NOT IN (SELECT game_id FROM inc)),
ch AS (SELECT strftime(make_timestamp(end_time * 1000000), '%Y-%m') AS month FROM inc
       UNION SELECT strftime(make_timestamp(end_time * 1000000), '%Y-%m') FROM st WHERE game_id IN (SELECT game_id FROM inc))
SELECT username, strftime(make_timestamp(end_time * 1000000), '%Y-%m') AS month, count(*) AS n_games,
       count_if(result = 'win') AS wins, count_if(result = 'loss') AS losses, count_if(result = 'draw') AS draws,
       count_if(result = 'win') / count(*) AS win_rate,
       strftime(make_timestamp(end_time * 1000000), '%Y-%m') IN (SELECT month FROM ch) AS refreshed
FROM fin GROUP BY ALL
