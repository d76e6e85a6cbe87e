WITH new AS (SELECT DISTINCT username, year, month, 1740441600::BIGINT AS fetched_at FROM archive_fetches
             WHERE http_status = 200 AND corrupt_record IS NULL AND fetched_at <= TIMESTAMPTZ '2025-02-25 00:00:00+00')
SELECT * FROM new
UNION ALL
SELECT DISTINCT username, year, month, fetched_at FROM fetch_log l
WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.username = l.username AND n.year = l.year AND n.month = l.month)
