-- Plays with both scores, the margin and the seconds remaining known.
SELECT game_id, play_id, sequence_number, period, seconds_remaining, home_score, away_score,
       score_margin, scoring_play
FROM plays
WHERE home_score IS NOT NULL AND away_score IS NOT NULL AND score_margin IS NOT NULL
  AND seconds_remaining IS NOT NULL
