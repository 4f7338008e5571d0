-- Pairs of models on the plays both have scored, with the error of the difference by games.
WITH e AS MATERIALIZED (SELECT model_path, game_id, play_id, (p - y) * (p - y) AS e FROM @evaluation_rows@),
shared AS (
  SELECT a.model_path AS model_a, b.model_path AS model_b, a.game_id, a.e AS e_a, b.e AS e_b
  FROM e a JOIN e b ON a.game_id = b.game_id AND a.play_id = b.play_id AND a.model_path < b.model_path),
totals AS (
  SELECT model_a, model_b, count(*) AS shared_plays, count(DISTINCT game_id) AS shared_games,
    avg(e_a) AS brier_a, avg(e_b) AS brier_b, avg(e_a) - avg(e_b) AS brier_difference
  FROM shared GROUP BY ALL),
by_game AS (
  SELECT s.model_a, s.model_b, s.game_id, sum(s.e_a - s.e_b - t.brier_difference) AS off
  FROM shared s JOIN totals t ON t.model_a = s.model_a AND t.model_b = s.model_b GROUP BY ALL),
spread AS (SELECT model_a, model_b, sum(off * off) AS spread FROM by_game GROUP BY ALL)
SELECT t.*, CASE WHEN shared_games > 1
  THEN sqrt(shared_games / (shared_games - 1) * spread) / shared_plays END AS difference_error
FROM totals t JOIN spread s ON s.model_a = t.model_a AND s.model_b = t.model_b
