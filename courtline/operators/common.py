"""Orderings and small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.operators.ranking import pinned

#: Play order within a game: feed position, then play id as text. Stale plays
#: of a reloaded game can share a sequence number, so the id breaks the tie.
PLAY_ORDER = ["sequence_number", "play_id"]


def play_order() -> Column:
    return F.struct(*[F.col(c) for c in PLAY_ORDER])


def both_scores() -> Column:
    return F.col("home_score").isNotNull() & F.col("away_score").isNotNull()


def is_eligible() -> Column:
    """A play the model can use: both scores, margin and seconds known."""
    return (both_scores() & F.col("score_margin").isNotNull()
            & F.col("seconds_remaining").isNotNull())


def only_game(df: DataFrame, game_id: str | None) -> DataFrame:
    """Rows of one game (exact text) when ``game_id`` is given; pushed to the scan."""
    return df if game_id is None else df.where(F.col("game_id") == F.lit(game_id))


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number rows 1, 2, ... in a total ``order`` without gathering them in one task.

    The order must be total (end it with a unique key). Rows are
    range-partitioned and sorted, then pinned by a checkpoint; a row's number
    is its index inside its partition plus the rows of all earlier
    partitions. The per-partition counts are one row per partition, so that
    small table is broadcast and the rows are not shuffled again.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = pinned(df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                    .withColumn("_slice", F.spark_partition_id()))
    # the id's low 33 bits count rows within the partition, in the pinned order
    indexed = ranged.withColumn(
        "_i", F.monotonically_increasing_id() - F.shiftleft(F.col("_slice").cast("long"), 33))
    counts = ranged.groupBy("_slice").agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_all", F.lit(0))
    earlier = Window.partitionBy("_all").orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select("_slice", F.coalesce(F.sum("_n").over(earlier), F.lit(0))
                            .alias("_offset"))
    out = indexed.join(F.broadcast(offsets), "_slice")
    return out.withColumn(name, (F.col("_offset") + F.col("_i") + 1).cast("int")).drop(
        "_slice", "_i", "_offset")


def latest_row(df: DataFrame, keys: list[str], order: list[str], cols: list[str]) -> DataFrame:
    """Per key, the row with the greatest ``order`` (struct comparison, NULL lowest)."""
    picked = df.groupBy(*keys).agg(F.max(F.struct(*[F.col(c) for c in order + cols])).alias("_r"))
    return picked.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in order + cols
                                  if c not in keys])


def number_top(df: DataFrame, order: list[Column], limit: int, name: str = "position") -> DataFrame:
    """The first ``limit`` rows in ``order``, numbered 1, 2, ...

    Each task keeps its own top ``limit`` before one task merges them, so only
    ``limit`` rows per partition move, whatever the input size.
    """
    top = df.orderBy(*order).limit(limit)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
