-- One games row per current document, with its fetch order.
WITH d AS (
  SELECT *, CASE WHEN json_type(j, '$.header.competitions') = 'ARRAY'
                      AND json_array_length(j, '$.header.competitions') > 0
                 THEN json_extract(j, '$.header.competitions[0]') ELSE json_extract(j, '$.header') END AS ev,
         CASE WHEN json_type(j, '$.header.competitions') = 'ARRAY'
                   AND json_type(j, '$.header.competitions[0].competitors') = 'ARRAY'
              THEN CAST(json_extract(j, '$.header.competitions[0].competitors') AS JSON[]) END AS comps
  FROM @current_documents@),
t AS (
  SELECT *, list_filter(comps, lambda c: c->>'$.homeAway' = 'home')[1] AS home,
            list_filter(comps, lambda c: c->>'$.homeAway' = 'away')[1] AS away
  FROM d),
g AS (
  SELECT event_id, fetch_id, fetched_at,
         coalesce(nullif(ev->>'$.id', ''), event_id) AS game_id,
         coalesce(nullif(ev->>'$.date', ''), nullif(j->>'$.header.date', '')) AS date_text,
         j->>'$.header.name' AS header_name, j->>'$.header.shortName' AS header_short,
         ev->>'$.status.type.name' AS status,
         home->>'$.team.id' AS home_team_id,
         coalesce(nullif(home->>'$.team.displayName', ''), home->>'$.team.name') AS home_team_name,
         home->>'$.team.abbreviation' AS home_team_abbrev,
         away->>'$.team.id' AS away_team_id,
         coalesce(nullif(away->>'$.team.displayName', ''), away->>'$.team.name') AS away_team_name,
         away->>'$.team.abbreviation' AS away_team_abbrev
  FROM t)
SELECT *, CASE WHEN coalesce(away_team_abbrev, '') <> '' AND coalesce(home_team_abbrev, '') <> ''
               THEN away_team_abbrev || ' @ ' || home_team_abbrev END AS fallback
FROM g
