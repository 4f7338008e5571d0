-- Display texts of each game (UTC dates, English month names).
SELECT game_id,
       coalesce(short_name, game_id) AS title,
       coalesce(short_name, game_id) || ' - ' ||
         coalesce(strftime(game_date AT TIME ZONE 'UTC', '%b %-d, %Y'), 'Unknown date') ||
         CASE WHEN home_score_final IS NOT NULL AND away_score_final IS NOT NULL
              THEN ' - ' || away_score_final || '-' || home_score_final ELSE '' END AS label,
       coalesce(strftime(game_date AT TIME ZONE 'UTC', '%B %-d, %Y'), 'Unknown date') AS long_date,
       coalesce(status, 'unknown') AS status_text,
       CASE WHEN home_score_final IS NOT NULL AND away_score_final IS NOT NULL
            THEN coalesce(away_team_abbrev, '') || ' ' || away_score_final || ' - ' ||
                 coalesce(home_team_abbrev, '') || ' ' || home_score_final
            ELSE 'n/a' END AS score_line
FROM @games_with_stats@
