-- Fourteen measures per game with a play holding both scores.
WITH log AS (SELECT * FROM @play_log@),
fin AS (
  SELECT game_id, home_score, away_score FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY sequence_number DESC, play_id DESC) AS rn
    FROM log WHERE home_score IS NOT NULL AND away_score IS NOT NULL) WHERE rn = 1),
pr AS (
  SELECT game_id,
         max(CASE WHEN f = 1 THEN home_win_probability END) AS opening,
         max(CASE WHEN l = 1 THEN home_win_probability END) AS final,
         max(home_win_probability) - min(home_win_probability) AS swing
  FROM (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY sequence_number, play_id) AS f,
               row_number() OVER (PARTITION BY game_id ORDER BY sequence_number DESC, play_id DESC) AS l
        FROM log WHERE home_win_probability IS NOT NULL)
  GROUP BY game_id),
lc AS (
  SELECT game_id, sum(CASE WHEN s * prev < 0 THEN 1 ELSE 0 END) AS lead_changes,
         max(score_margin) AS hi, min(score_margin) AS lo
  FROM (SELECT game_id, score_margin, sign(score_margin) AS s,
               lag(sign(score_margin)) OVER (PARTITION BY game_id ORDER BY sequence_number, play_id) AS prev
        FROM log WHERE home_score IS NOT NULL AND away_score IS NOT NULL AND score_margin IS NOT NULL)
  GROUP BY game_id),
cnt AS (SELECT game_id, count(home_win_probability) AS scored_plays, count(*) AS total_plays
        FROM log GROUP BY game_id)
SELECT fin.game_id,
       fin.home_score AS home_score_final, fin.away_score AS away_score_final,
       CASE WHEN fin.home_score > fin.away_score THEN 'Home' ELSE 'Away' END AS winner,
       fin.home_score + fin.away_score AS total_score,
       fin.home_score - fin.away_score AS final_margin,
       abs(fin.home_score - fin.away_score) AS abs_final_margin,
       pr.opening AS opening_home_win_probability, pr.final AS final_home_win_probability,
       pr.swing AS win_probability_swing,
       CAST(coalesce(lc.lead_changes, 0) AS INTEGER) AS lead_changes,
       lc.hi AS largest_home_lead, abs(lc.lo) AS largest_away_lead,
       cnt.scored_plays, cnt.total_plays
FROM fin
JOIN cnt ON cnt.game_id = fin.game_id
LEFT JOIN pr ON pr.game_id = fin.game_id
LEFT JOIN lc ON lc.game_id = fin.game_id
