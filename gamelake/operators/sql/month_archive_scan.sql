WITH m AS (SELECT username, year, month, count_if(http_status = 200 AND corrupt_record IS NULL)::BIGINT AS n_landings,
                  (count(*) - count_if(http_status = 200 AND corrupt_record IS NULL))::BIGINT AS n_failed FROM archive_fetches GROUP BY ALL),
g AS (SELECT f.username, f.year, f.month, count(DISTINCT (g.fetch_id, g.position)) AS n_games,
             count(DISTINCT g.url) AS n_urls
      FROM archive_games g JOIN archive_fetches f ON f.fetch_id = g.fetch_id AND f.http_status = 200 AND corrupt_record IS NULL GROUP BY ALL)
SELECT m.username, m.year, m.month, n_landings, n_failed, coalesce(n_games, 0)::BIGINT AS n_games,
       coalesce(n_urls, 0)::BIGINT AS n_distinct_urls
FROM m LEFT JOIN g USING (username, year, month)
