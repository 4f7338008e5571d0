"""Recover stored plays that the model can't use for a missing score or clock.

A missing score is settled when the nearest known values before and after the play are
equal. Looking both ways needs the play order, but a game may be huge, so plays are read
in blocks of consecutive sequence numbers: each block fills what lies between its own
values and takes the last value before it and the first one after it from its neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.clock import whole_clock_seconds
from courtline.operators.common import PLAY_ORDER, play_order
from courtline.operators.games import BLOCK_PLAYS

SCORES = ["home_score", "away_score"]
REPAIRED_COLUMNS = ["seconds_remaining", *SCORES, "score_margin"]


def _nearest(rows: DataFrame, columns: list[str], block_plays: int) -> DataFrame:
    """``rows`` with the nearest known value before and after each play, as
    ``_before_<column>`` and ``_after_<column>``."""
    blocks = rows.withColumn("_block", F.floor(F.col("sequence_number") / block_plays))

    def known(c: str) -> Column:
        return F.when(F.col(c).isNotNull(), play_order())

    ends = blocks.groupBy("game_id", "_block").agg(
        *[F.min_by(c, known(c)).alias(f"_first_{c}") for c in columns],
        *[F.max_by(c, known(c)).alias(f"_last_{c}") for c in columns])
    by_block = Window.partitionBy("game_id")
    up = by_block.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    down = by_block.orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    outside = ends.select(
        "game_id", "_block", *[F.last(f"_last_{c}", True).over(up).alias(f"_up_{c}") for c in columns],
        *[F.last(f"_first_{c}", True).over(down).alias(f"_down_{c}") for c in columns])

    inside = Window.partitionBy("game_id", "_block")
    forward = inside.orderBy(*PLAY_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    # read backwards instead of looking ahead: each row is then visited once
    backward = inside.orderBy(*[F.desc(c) for c in PLAY_ORDER]).rowsBetween(Window.unboundedPreceding, -1)
    local = blocks.select(
        "*", *[F.last(c, True).over(forward).alias(f"_in_before_{c}") for c in columns],
        *[F.last(c, True).over(backward).alias(f"_in_after_{c}") for c in columns])
    return local.join(outside, ["game_id", "_block"]).select(
        *rows.columns, *[F.coalesce(f"_in_before_{c}", f"_up_{c}").alias(f"_before_{c}") for c in columns],
        *[F.coalesce(f"_in_after_{c}", f"_down_{c}").alias(f"_after_{c}") for c in columns])


def repair_plays(plays: DataFrame, block_plays: int = BLOCK_PLAYS) -> DataFrame:
    """Every stored play with its seconds, scores and margin, missing ones filled where
    the game settles them; known values never change.

    ``repaired`` says that something was filled, ``usable`` that the model can now use
    the play. Clocks under a minute (``45.2``), which the loader doesn't read, count in
    whole seconds.
    """
    rows = plays.select("game_id", *PLAY_ORDER, "period", "clock_display", *REPAIRED_COLUMNS)

    def settled(c: str) -> Column:
        return F.coalesce(c, F.when(F.col(f"_before_{c}") == F.col(f"_after_{c}"), F.col(f"_before_{c}")))

    old = {c: F.col(c).alias(f"_old_{c}") for c in REPAIRED_COLUMNS}
    filled = (_nearest(rows, SCORES, block_plays).select("*", *old.values())
              .withColumns({c: settled(c) for c in SCORES})
              .withColumns({
                  "score_margin": F.coalesce("score_margin", F.col("home_score") - F.col("away_score")),
                  "seconds_remaining": F.coalesce("seconds_remaining", whole_clock_seconds(
                      F.col("clock_display"), F.col("period")))}))

    def any_of(test) -> Column:
        return F.exists(F.array(*[test(c) for c in REPAIRED_COLUMNS]), lambda found: found)

    return filled.select(
        "game_id", "play_id", *REPAIRED_COLUMNS,
        any_of(lambda c: F.col(f"_old_{c}").isNull() & F.col(c).isNotNull()).alias("repaired"),
        (~any_of(lambda c: F.col(c).isNull())).alias("usable"))
