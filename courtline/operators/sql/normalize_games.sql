-- One games row per game id; the latest fetched document wins.
SELECT game_id,
       coalesce(try_strptime(date_text, '%Y-%m-%dT%H:%MZ')::TIMESTAMPTZ, TRY_CAST(date_text AS TIMESTAMPTZ)) AS game_date,
       coalesce(nullif(header_name, ''), fallback) AS name,
       coalesce(nullif(header_short, ''), fallback) AS short_name,
       status, home_team_id, home_team_name, home_team_abbrev, away_team_id, away_team_name,
       away_team_abbrev
FROM (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC, fetch_id DESC) AS rn
      FROM @document_games@)
WHERE rn = 1
