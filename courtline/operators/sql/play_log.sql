-- Every play with the current probability of its game's latest model.
WITH store AS (
  SELECT game_id, play_id, model_path, home_win_probability
  FROM (SELECT *, row_number() OVER (PARTITION BY game_id, play_id, model_path
                                     ORDER BY scored_at DESC, home_win_probability DESC) AS rn
        FROM predictions) WHERE rn = 1),
latest AS (
  SELECT game_id, model_path FROM (
    SELECT game_id, model_path,
           row_number() OVER (PARTITION BY game_id ORDER BY m DESC, model_path DESC) AS rn
    FROM (SELECT game_id, model_path, max(scored_at) AS m FROM predictions
          GROUP BY game_id, model_path)) WHERE rn = 1)
SELECT p.game_id, p.play_id, p.sequence_number, p.period, p.clock_display, p.home_score,
       p.away_score, p.score_margin, s.home_win_probability, p.play_type_text, p.text
FROM plays p
LEFT JOIN latest l ON l.game_id = p.game_id
LEFT JOIN store s ON s.game_id = p.game_id AND s.play_id = p.play_id AND s.model_path = l.model_path
