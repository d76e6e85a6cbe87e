SELECT DISTINCT year, month FROM fetch_log WHERE username = (SELECT min(username) FROM fetch_log)
