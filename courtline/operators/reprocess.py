"""Stored plays read again from the feed JSON that is kept with them."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.operators.normalize import PLAY_COLUMNS, flatten_plays
from courtline.sources.feed import allow_repeated_keys, is_object

#: What a play is known by and where it came from: never rewritten.
KEPT = ["game_id", "play_id", "sequence_number", "raw_json"]
READ_AGAIN = [c for c in PLAY_COLUMNS if c not in KEPT]


def changed_plays(plays: DataFrame) -> DataFrame:
    """Plays with a value that the loader now reads otherwise from ``raw_json``: the play
    columns as they should be, and the present ones in ``stored``."""
    allow_repeated_keys(plays.sparkSession)
    rows = plays.where(is_object(F.col("raw_json"))).select(
        "game_id", "sequence_number", F.try_parse_json("raw_json").alias("play"),
        F.struct(*PLAY_COLUMNS).alias("stored"))
    values = flatten_plays(rows, ["stored"]).withColumns({c: F.col(f"stored.{c}") for c in KEPT})
    # a filter on plain columns would move below them and parse the JSON anew for each comparison
    read = values.select(F.inline(F.array(F.struct(*values.columns))))
    return read.where(reduce(or_, [~F.col(c).eqNullSafe(F.col(f"stored.{c}")) for c in READ_AGAIN]))


def value_changes(changed: DataFrame) -> DataFrame:
    """One row for each changed value of :func:`changed_plays`, as text."""
    values = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                F.col(f"stored.{c}").cast("string").alias("stored_value"),
                                F.col(c).cast("string").alias("feed_value")) for c in READ_AGAIN])
    return changed.select("game_id", "play_id", F.inline(values)).where(
        ~F.col("stored_value").eqNullSafe(F.col("feed_value")))


def unreadable_plays(plays: DataFrame) -> DataFrame:
    """Keys of plays whose ``raw_json`` is no JSON object."""
    return plays.where(~F.coalesce(is_object(F.col("raw_json")), F.lit(False))).select("game_id", "play_id")
