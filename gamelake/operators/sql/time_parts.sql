SELECT DISTINCT fetch_id, position,
  strftime(make_timestamp(end_time*1000000), '%Y-%m-%dT%H:%M:%S+00:00') AS end_datetime,
  hour(make_timestamp(end_time*1000000))::TINYINT AS hour_of_day,
  (isodow(make_timestamp(end_time*1000000)) - 1)::TINYINT AS day_of_week
FROM archive_games WHERE end_time IS NOT NULL
