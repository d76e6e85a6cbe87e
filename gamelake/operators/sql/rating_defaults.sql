WITH r AS (SELECT DISTINCT ON (fetch_id, position) * FROM archive_games WHERE white IS NOT NULL AND NOT (white.username IS NULL AND white.rating IS NULL AND white.result IS NULL AND white.uuid IS NULL) AND black IS NOT NULL AND NOT (black.username IS NULL AND black.rating IS NULL AND black.result IS NULL AND black.uuid IS NULL)),
p AS (SELECT *, coalesce(lower(white.username) = lower(username), false) AS w FROM r)

SELECT fetch_id, position,
  coalesce(trunc(TRY_CAST(CASE WHEN w THEN white.rating ELSE black.rating END AS DOUBLE))::INT, 0) AS my_rating,
  coalesce(trunc(TRY_CAST(CASE WHEN w THEN black.rating ELSE white.rating END AS DOUBLE))::INT, 0) AS opponent_rating,
  (CASE WHEN w THEN accuracies.white ELSE accuracies.black END)::FLOAT AS my_accuracy,
  (CASE WHEN w THEN accuracies.black ELSE accuracies.white END)::FLOAT AS opponent_accuracy
FROM p
