"""Display texts for game pages: dates, labels, score lines, percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_DATE = "Unknown date"


def short_date(ts: Column) -> Column:
    """Like ``Nov 5, 2025`` (English month, day without a leading zero)."""
    return F.coalesce(F.date_format(ts, "MMM d, yyyy"), F.lit(UNKNOWN_DATE))


def long_date(ts: Column) -> Column:
    """Like ``November 5, 2025``."""
    return F.coalesce(F.date_format(ts, "MMMM d, yyyy"), F.lit(UNKNOWN_DATE))


def month_label(ts: Column) -> Column:
    """Like ``November 2025``; NULL for a NULL time."""
    return F.date_format(ts, "MMMM yyyy")


def pct(x: Column) -> Column:
    """``12.3%`` or ``n/a``."""
    return F.coalesce(F.concat(F.format_number(x * 100, 1), F.lit("%")), F.lit("n/a"))


def score(x: Column) -> Column:
    """``0.838`` or ``n/a``."""
    return F.coalesce(F.format_number(x, 3), F.lit("n/a"))


def number(x: Column) -> Column:
    """Truncated and comma-grouped, or ``n/a``."""
    return F.coalesce(F.format_number(x.cast("bigint"), 0), F.lit("n/a"))
