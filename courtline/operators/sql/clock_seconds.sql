-- Seconds remaining computed from each feed play's clock and period.
SELECT game_id, sequence_number, clock_display, period, seconds_remaining FROM @normalize_plays@
