-- Per game stored and in the feed: plays a reload adds, changes, leaves stale or leaves unchanged.
WITH n AS (SELECT * FROM (
             SELECT *, row_number() OVER (PARTITION BY game_id, play_id ORDER BY sequence_number DESC) AS rn
             FROM @normalize_plays@) WHERE rn = 1),
g AS (SELECT DISTINCT game_id FROM plays WHERE game_id IN (SELECT game_id FROM n)),
o AS (SELECT * FROM plays WHERE game_id IN (SELECT game_id FROM g)),
nn AS (SELECT * FROM n WHERE game_id IN (SELECT game_id FROM g)),
j AS (
  SELECT coalesce(o.game_id, nn.game_id) AS game_id, o.play_id IS NOT NULL AS in_o, nn.play_id IS NOT NULL AS in_n,
         (o.sequence_number IS NOT DISTINCT FROM nn.sequence_number AND o.period IS NOT DISTINCT FROM nn.period
          AND o.clock_display IS NOT DISTINCT FROM nn.clock_display
          AND o.seconds_remaining IS NOT DISTINCT FROM nn.seconds_remaining
          AND o.home_score IS NOT DISTINCT FROM nn.home_score AND o.away_score IS NOT DISTINCT FROM nn.away_score
          AND o.score_margin IS NOT DISTINCT FROM nn.score_margin
          AND o.scoring_play IS NOT DISTINCT FROM nn.scoring_play AND o.team_id IS NOT DISTINCT FROM nn.team_id
          AND o.play_type_id IS NOT DISTINCT FROM nn.play_type_id
          AND o.play_type_text IS NOT DISTINCT FROM nn.play_type_text AND o.text IS NOT DISTINCT FROM nn.text) AS same
  FROM o FULL JOIN nn ON o.game_id = nn.game_id AND o.play_id = nn.play_id)
SELECT game_id,
       count(*) FILTER (WHERE NOT in_o) AS plays_added,
       count(*) FILTER (WHERE in_o AND in_n AND NOT same) AS plays_changed,
       count(*) FILTER (WHERE NOT in_n) AS plays_vanished,
       count(*) FILTER (WHERE in_o AND in_n AND same) AS plays_unchanged
FROM j GROUP BY game_id
