-- Plays with a latest-model probability.
SELECT game_id, play_id, sequence_number, home_win_probability
FROM @play_log@ WHERE home_win_probability IS NOT NULL
