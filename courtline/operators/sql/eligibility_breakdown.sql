-- Per game: plays, eligible plays and the reasons the others are not.
SELECT game_id, count(*) AS total_plays,
       count(*) FILTER (WHERE home_score IS NOT NULL AND away_score IS NOT NULL
                        AND score_margin IS NOT NULL AND seconds_remaining IS NOT NULL) AS eligible_plays,
       count(*) FILTER (WHERE seconds_remaining IS NULL) AS null_seconds,
       count(*) FILTER (WHERE home_score IS NULL) AS null_home_score,
       count(*) FILTER (WHERE away_score IS NULL) AS null_away_score,
       count(*) FILTER (WHERE score_margin IS NULL) AS null_margin,
       count(*) FILTER (WHERE clock_display IS NOT NULL AND clock_display <> ''
                        AND strpos(clock_display, ':') = 0) AS clock_without_colon,
       count(*) FILTER (WHERE period IS NULL) AS null_period,
       (count(*) FILTER (WHERE home_score IS NOT NULL AND away_score IS NOT NULL
                         AND score_margin IS NOT NULL AND seconds_remaining IS NOT NULL))::DOUBLE
         / count(*) AS eligible_share
FROM plays GROUP BY game_id
