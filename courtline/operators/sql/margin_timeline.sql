-- Plays with a stored margin.
SELECT game_id, play_id, sequence_number, score_margin FROM plays WHERE score_margin IS NOT NULL
