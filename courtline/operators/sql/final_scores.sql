-- Scores of each game's last play with both scores, and of its last eligible play.
WITH scored AS (
  SELECT game_id, home_score, away_score,
         row_number() OVER (PARTITION BY game_id ORDER BY sequence_number DESC, play_id DESC) AS rn
  FROM plays WHERE home_score IS NOT NULL AND away_score IS NOT NULL),
eligible AS (
  SELECT game_id, home_score, away_score,
         row_number() OVER (PARTITION BY game_id ORDER BY sequence_number DESC, play_id DESC) AS rn
  FROM plays WHERE home_score IS NOT NULL AND away_score IS NOT NULL
    AND score_margin IS NOT NULL AND seconds_remaining IS NOT NULL)
SELECT s.game_id, s.home_score AS final_home_score, s.away_score AS final_away_score,
       e.home_score AS label_home_score, e.away_score AS label_away_score
FROM scored s LEFT JOIN eligible e ON e.game_id = s.game_id AND e.rn = 1
WHERE s.rn = 1
