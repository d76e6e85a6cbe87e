WITH b AS (SELECT *, split_part(fen, ' ', 1) AS board FROM stored_games WHERE fen <> ''),
l AS (SELECT *, list_sum(list_transform(string_split(board, ''), lambda x: CASE x
        WHEN 'P' THEN 1 WHEN 'N' THEN 3 WHEN 'B' THEN 3 WHEN 'R' THEN 5 WHEN 'Q' THEN 9
        WHEN 'p' THEN -1 WHEN 'n' THEN -3 WHEN 'b' THEN -3 WHEN 'r' THEN -5 WHEN 'q' THEN -9 ELSE 0 END)) AS lead FROM b)
SELECT time_class, coalesce(CASE WHEN color = 'white' THEN lead ELSE -lead END, 0)::INT AS balance, count(*) AS n_games,
       count_if(result = 'win') AS wins, count_if(result = 'loss') AS losses, count_if(result = 'draw') AS draws,
       count_if(result_detail = 'timeout') AS lost_on_time, count_if(result_detail = 'resigned') AS resigned
FROM l GROUP BY ALL
