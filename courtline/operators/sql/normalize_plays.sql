-- The 15 stored play columns of every current feed play.
WITH e AS (SELECT game_id, sequence_number, play_json::JSON AS p FROM @explode_plays@),
f AS (
  SELECT game_id, sequence_number, p,
         CASE WHEN json_type(p, '$.id') IS NULL OR json_type(p, '$.id') = 'NULL'
                   OR (json_type(p, '$.id') = 'VARCHAR' AND p->>'$.id' = '')
                   OR (json_type(p, '$.id') IN ('UBIGINT', 'BIGINT') AND p->>'$.id' = '0')
              THEN game_id || '-' || sequence_number ELSE p->>'$.id' END AS play_id,
         CASE WHEN json_type(p, '$.period') = 'OBJECT' THEN TRY_CAST(p->>'$.period.number' AS INTEGER)
              ELSE TRY_CAST(p->>'$.period' AS INTEGER) END AS period,
         CASE WHEN json_type(p, '$.clock') = 'OBJECT' THEN p->>'$.clock.displayValue'
              ELSE p->>'$.clock' END AS clock_display,
         CASE WHEN json_type(p, '$.homeScore') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(p->>'$.homeScore' AS INTEGER)
              WHEN json_type(p, '$.homeScore') = 'VARCHAR' AND regexp_matches(p->>'$.homeScore', '^\s*[+-]?[0-9]+\s*$')
              THEN TRY_CAST(regexp_extract(p->>'$.homeScore', '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) END AS home_score,
         CASE WHEN json_type(p, '$.awayScore') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(p->>'$.awayScore' AS INTEGER)
              WHEN json_type(p, '$.awayScore') = 'VARCHAR' AND regexp_matches(p->>'$.awayScore', '^\s*[+-]?[0-9]+\s*$')
              THEN TRY_CAST(regexp_extract(p->>'$.awayScore', '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) END AS away_score
  FROM e),
c AS (
  SELECT *, CASE WHEN strpos(clock_display, ':') > 0 THEN split_part(clock_display, ':', 1) END AS mm,
            CASE WHEN strpos(clock_display, ':') > 0 THEN substr(clock_display, strpos(clock_display, ':') + 1) END AS ss
  FROM f)
SELECT game_id, play_id, sequence_number, period, clock_display,
       CASE WHEN period IS NOT NULL AND regexp_matches(mm, '^\s*[+-]?[0-9]+\s*$')
                 AND regexp_matches(ss, '^\s*[+-]?[0-9]+\s*$')
            THEN CAST(greatest(4 - period, 0) * 720
                      + greatest(0, 60 * CAST(regexp_extract(mm, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT)
                                    + CAST(regexp_extract(ss, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT)) AS INTEGER)
       END AS seconds_remaining,
       home_score, away_score, home_score - away_score AS score_margin,
       TRY_CAST(p->>'$.scoringPlay' AS BOOLEAN) AS scoring_play,
       p->>'$.team.id' AS team_id, p->>'$.type.id' AS play_type_id, p->>'$.type.text' AS play_type_text,
       p->>'$.text' AS text, CAST(p AS VARCHAR) AS raw_json
FROM c
