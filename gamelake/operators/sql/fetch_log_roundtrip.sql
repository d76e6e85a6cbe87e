SELECT username, year, month, fetched_at FROM fetch_log
