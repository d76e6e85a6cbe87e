WITH r AS (SELECT *, count(*) OVER (PARTITION BY game_id) AS n FROM stored_games),
f AS (
  SELECT 'empty_id' AS rule FROM r WHERE game_id = ''
  UNION ALL SELECT 'bad_result' FROM r WHERE result NOT IN ('win','loss','draw')
  UNION ALL SELECT 'bad_color' FROM r WHERE color NOT IN ('white','black')
  UNION ALL SELECT 'time_mismatch' FROM r WHERE
      coalesce(end_datetime <> strftime(make_timestamp(end_time*1000000), '%Y-%m-%dT%H:%M:%S+00:00'), false)
   OR coalesce(hour_of_day <> hour(make_timestamp(end_time*1000000)), false)
   OR coalesce(day_of_week <> isodow(make_timestamp(end_time*1000000)) - 1, false)
  UNION ALL SELECT 'zero_rating' FROM r WHERE my_rating = 0 OR opponent_rating = 0
  UNION ALL SELECT 'repeated_id' FROM r WHERE n > 1
  UNION ALL SELECT 'bad_accuracy' FROM r WHERE my_accuracy < 0 OR my_accuracy > 100 OR opponent_accuracy < 0 OR opponent_accuracy > 100)
SELECT rule, count(*)::BIGINT AS n_rows FROM f GROUP BY rule
