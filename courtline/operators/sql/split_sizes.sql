-- Rows, games and home wins on each side of the default split.
WITH s AS (SELECT * FROM @split_games@),
sides AS (SELECT * FROM (VALUES ('train', false), ('test', true)) t(side, is_test))
SELECT sides.side,
       (SELECT count(*) FROM @training_frame@ f JOIN s ON s.game_id = f.game_id
         WHERE s.is_test = sides.is_test) AS rows,
       (SELECT count(*) FROM s WHERE s.is_test = sides.is_test) AS games,
       (SELECT count(*) FROM s WHERE s.is_test = sides.is_test AND s.label = 1) AS home_wins
FROM sides
