WITH r AS (SELECT DISTINCT ON (fetch_id, position) * FROM archive_games WHERE white IS NOT NULL AND NOT (white.username IS NULL AND white.rating IS NULL AND white.result IS NULL AND white.uuid IS NULL) AND black IS NOT NULL AND NOT (black.username IS NULL AND black.rating IS NULL AND black.result IS NULL AND black.uuid IS NULL)),
p AS (SELECT *, coalesce(lower(white.username) = lower(username), false) AS w FROM r)

SELECT fetch_id, position, CASE WHEN w THEN 'white' ELSE 'black' END AS color,
       coalesce(CASE WHEN w THEN black.username ELSE white.username END, '') AS opponent,
       coalesce(CASE WHEN w THEN white.result ELSE black.result END, '') AS result_detail
FROM p
