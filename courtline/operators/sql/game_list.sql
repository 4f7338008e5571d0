-- All games, newest first, undated last.
SELECT CAST(row_number() OVER (ORDER BY game_date DESC NULLS LAST, game_id) AS INTEGER) AS position,
       game_id, game_date, short_name, status, home_team_abbrev, away_team_abbrev
FROM games
