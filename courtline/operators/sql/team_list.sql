-- Distinct home or away abbreviations in text order.
SELECT team, CAST(row_number() OVER (ORDER BY team) AS INTEGER) AS position FROM (
  SELECT home_team_abbrev AS team FROM games WHERE home_team_abbrev IS NOT NULL
  UNION SELECT away_team_abbrev FROM games WHERE away_team_abbrev IS NOT NULL)
