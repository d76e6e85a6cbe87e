WITH r AS (SELECT DISTINCT ON (g.fetch_id, g.position) g.fetch_id, g.position, g.url, g.end_time,
                  f.username, f.year, f.month, f.fetched_at
           FROM archive_games g JOIN archive_fetches f USING (fetch_id) WHERE g.end_time IS NOT NULL),
okf AS (SELECT * FROM archive_fetches WHERE http_status = 200 AND corrupt_record IS NULL),
x AS (SELECT r.*,
        NOT (r.end_time >= epoch(make_timestamp(r.year, r.month, 1, 0, 0, 0))
             AND r.end_time < epoch(make_timestamp(r.year, r.month, 1, 0, 0, 0) + INTERVAL 1 MONTH)) AS outside_month,
        EXISTS (SELECT 1 FROM okf o WHERE o.username = r.username AND o.year = r.year AND o.month = r.month
                  AND o.fetched_at < r.fetched_at
                  AND NOT EXISTS (SELECT 1 FROM archive_games g2 WHERE g2.fetch_id = o.fetch_id AND g2.url = r.url)) AS relanded
      FROM r)
SELECT fetch_id, position, outside_month, relanded, (epoch(fetched_at) - end_time)::BIGINT AS lag_seconds
FROM x WHERE outside_month OR relanded
