-- The games table after merging the current documents' games (write times left out).
WITH n AS (SELECT * FROM @normalize_games@)
SELECT game_id, game_date, name, short_name, status, home_team_id, home_team_name,
       home_team_abbrev, away_team_id, away_team_name, away_team_abbrev
FROM games WHERE game_id NOT IN (SELECT game_id FROM n)
UNION ALL
SELECT * FROM n
