-- One label per game of the training frame.
SELECT game_id, max(home_win)::INTEGER AS label FROM @training_frame@ GROUP BY game_id
