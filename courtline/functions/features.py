"""The win-probability model's 12 input features, in model order.

``period, seconds_remaining, home_score, away_score, score_margin`` are taken as
stored; the other seven are derived here. ``score_margin_per_minute`` divides the
margin by the minutes left (at least one second), in double precision and in
that order of operations so it matches the values the model was trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = [
    "period",
    "seconds_remaining",
    "home_score",
    "away_score",
    "score_margin",
    "abs_score_margin",
    "total_score",
    "score_margin_per_minute",
    "is_home_leading",
    "is_tied",
    "is_late_game",
    "is_scoring_play",
]

#: ``is_late_game`` is set at or under this many seconds remaining.
LATE_GAME_SECONDS = 300


def flag(cond: Column) -> Column:
    """1 when ``cond`` holds, else 0 (NULL counts as not holding)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def feature_columns(late_game_seconds: int = LATE_GAME_SECONDS) -> dict[str, Column]:
    """The seven derived features, from the five stored columns and ``scoring_play``."""
    margin = F.col("score_margin")
    secs = F.col("seconds_remaining")
    return {
        "abs_score_margin": F.abs(margin),
        "total_score": F.col("home_score") + F.col("away_score"),
        "score_margin_per_minute": margin.cast("double")
        / (F.greatest(secs, F.lit(1)).cast("double") / F.lit(60.0)),
        "is_home_leading": flag(margin > 0),
        "is_tied": flag(margin == 0),
        "is_late_game": flag(secs <= late_game_seconds),
        "is_scoring_play": flag(F.coalesce(F.col("scoring_play"), F.lit(False))),
    }


def with_features(df: DataFrame, late_game_seconds: int = LATE_GAME_SECONDS) -> DataFrame:
    """Add the derived features to a frame holding the stored ones."""
    return df.withColumns(feature_columns(late_game_seconds))


def feature_map() -> Column:
    """A ``MAP<STRING, DOUBLE>`` of feature name to value, in model order."""
    pairs = []
    for name in FEATURES:
        pairs += [F.lit(name), F.col(name).cast("double")]
    return F.create_map(*pairs)
