WITH li AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY username ORDER BY fetched_at DESC, index_id DESC) AS rk
                           FROM player_archives) WHERE rk = 1),
e AS (SELECT username, unnest(archives) AS url FROM li),
lm AS (SELECT DISTINCT username,
         TRY_CAST(CASE WHEN regexp_matches(split_part(rtrim(url, '/'), '/', -2), '^[0-9]+$') THEN split_part(rtrim(url, '/'), '/', -2) END AS INT) AS year,
         TRY_CAST(CASE WHEN regexp_matches(split_part(rtrim(url, '/'), '/', -1), '^[0-9]+$') THEN split_part(rtrim(url, '/'), '/', -1) END AS INT) AS month
       FROM e WHERE url IS NOT NULL)

SELECT username, year, month FROM lm
WHERE year IS NOT NULL AND month IS NOT NULL
  AND ((year = 2025 AND month = 2) OR NOT EXISTS (
    SELECT 1 FROM fetch_log f WHERE f.username = lm.username AND f.year = lm.year AND f.month = lm.month))
