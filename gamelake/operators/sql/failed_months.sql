SELECT username, year, month, count(*)::BIGINT AS n_attempts,
       arg_max(http_status, (fetched_at, fetch_id)) AS last_status, max(fetched_at) AS last_attempt,
       bool_or(corrupt_record IS NOT NULL) AS had_corrupt_body
FROM archive_fetches GROUP BY ALL
HAVING count_if(http_status = 200 AND corrupt_record IS NULL) = 0
