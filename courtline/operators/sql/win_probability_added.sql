-- Change of the home win probability from play to play, and from the play's team's side.
WITH moved AS (
  SELECT game_id, play_id, home_win_probability,
         home_win_probability - lag(home_win_probability) OVER (
           PARTITION BY game_id ORDER BY sequence_number, play_id) AS change
  FROM @play_log@ WHERE home_win_probability IS NOT NULL)
SELECT m.game_id, m.play_id, p.team_id, m.home_win_probability, m.change,
       CASE WHEN p.team_id = g.home_team_id THEN m.change
            WHEN p.team_id = g.away_team_id THEN -m.change END AS team_change
FROM moved m JOIN (SELECT DISTINCT game_id, play_id, team_id FROM plays) p USING (game_id, play_id)
LEFT JOIN games g USING (game_id)
