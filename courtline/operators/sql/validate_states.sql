-- Rule violations of each requested state, in rule order.
SELECT request_id, len(errs) = 0 AS valid, errs AS errors FROM (
  SELECT request_id, list_filter([
      CASE WHEN period IS NULL OR period < 1 OR period > 8 THEN 'period' END,
      CASE WHEN seconds_remaining IS NULL OR seconds_remaining < 0 OR seconds_remaining > 2880
           THEN 'seconds_remaining' END,
      CASE WHEN home_score IS NULL OR home_score < 0 THEN 'home_score' END,
      CASE WHEN away_score IS NULL OR away_score < 0 THEN 'away_score' END], lambda x: x IS NOT NULL) AS errs
  FROM game_states)
