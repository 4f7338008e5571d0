-- Home and away team of each current document.
SELECT event_id, home_team_id, home_team_name, home_team_abbrev, away_team_id, away_team_name,
       away_team_abbrev
FROM @document_games@
