SELECT DISTINCT fetch_id, position,
  coalesce(len(regexp_extract_all(regexp_replace(pgn, '(?s)\[.*?\]\s*', '', 'g'), '\b[0-9]+\.')), 0)::INT AS num_moves
FROM archive_games
