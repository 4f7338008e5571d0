-- Per label class, the max(1, round(n * 0.2)) games with the smallest md5('42:<id>') are test.
WITH o AS (SELECT game_id, label, md5('42:' || game_id) AS h FROM @game_outcomes@),
r AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY h, game_id) - 1 AS rk,
             count(*) OVER (PARTITION BY label) AS n FROM o)
SELECT game_id, label, rk < greatest(1, round_even(n * 0.2, 0)) AS is_test FROM r
