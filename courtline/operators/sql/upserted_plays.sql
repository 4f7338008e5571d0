-- The plays table after merging the current documents' plays (write times left out);
-- a play id repeated within a game keeps its greatest sequence number.
WITH n AS (SELECT * EXCLUDE (rn) FROM (
             SELECT *, row_number() OVER (PARTITION BY game_id, play_id ORDER BY sequence_number DESC) AS rn
             FROM @normalize_plays@) WHERE rn = 1)
SELECT game_id, play_id, sequence_number, period, clock_display, seconds_remaining, home_score,
       away_score, score_margin, scoring_play, team_id, play_type_id, play_type_text, text, raw_json
FROM plays p WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.game_id = p.game_id AND n.play_id = p.play_id)
UNION ALL
SELECT * FROM n
