WITH r AS (SELECT DISTINCT ON (fetch_id, position) fetch_id, position, username,
             split_part(rtrim(url, '/'), '/', -1) AS game_id FROM archive_games WHERE url IS NOT NULL)
SELECT game_id, list_sort(list_distinct(list(username))) AS players, count(*)::BIGINT AS n_rows
FROM r GROUP BY game_id HAVING count(DISTINCT username) >= 2
