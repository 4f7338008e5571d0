"""Checks of the warehouse's declared constraints, and cascade-delete counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_text(*cols: str) -> Column:
    """Key columns joined with ``|``, NULL as ''."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def _report(df: DataFrame, check: str, table: str) -> DataFrame:
    return df.select(F.lit(check).alias("check_name"), F.lit(table).alias("table_name"),
                     "key_value", F.col("rows").cast("bigint").alias("rows"))


def integrity_violations(games: DataFrame, plays: DataFrame, predictions: DataFrame) -> DataFrame:
    """One row per check, table and offending key; empty when the warehouse is clean.

    Checks: duplicate keys, NULL required columns, plays without a game,
    predictions without a play, and plays of a game sharing a sequence number.
    Each is an aggregate or anti-join keyed by the offending key.
    """
    def dup(df, cols):
        return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))
                .where(F.col("rows") > 1).select(key_text(*cols).alias("key_value"), "rows"))

    def nulls(df, required, key):
        bad = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
        return (df.where(bad).groupBy(key_text(*key).alias("key_value"))
                .agg(F.count(F.lit(1)).alias("rows")))

    game_ids = games.select("game_id").where(F.col("game_id").isNotNull()).distinct()
    orphan_plays = (plays.join(game_ids, "game_id", "left_anti")
                    .groupBy(key_text("game_id").alias("key_value"))
                    .agg(F.count(F.lit(1)).alias("rows")))
    play_keys = plays.select("game_id", "play_id").distinct()
    orphan_preds = (predictions.join(play_keys, ["game_id", "play_id"], "left_anti")
                    .groupBy(key_text("game_id", "play_id").alias("key_value"))
                    .agg(F.count(F.lit(1)).alias("rows")))
    collisions = (plays.where(F.col("sequence_number").isNotNull())
                  .groupBy("game_id", "sequence_number").agg(F.count(F.lit(1)).alias("rows"))
                  .where(F.col("rows") > 1)
                  .select(key_text("game_id", "sequence_number").alias("key_value"), "rows"))
    parts = [
        _report(dup(games, ["game_id"]), "duplicate_key", "games"),
        _report(dup(plays, ["game_id", "play_id"]), "duplicate_key", "plays"),
        _report(nulls(games, ["game_id"], ["game_id"]), "null_required", "games"),
        _report(nulls(plays, ["game_id", "play_id", "sequence_number", "raw_json"],
                      ["game_id", "play_id"]), "null_required", "plays"),
        _report(orphan_plays, "orphan_play", "plays"),
        _report(orphan_preds, "orphan_prediction", "predictions"),
        _report(collisions, "sequence_collision", "plays"),
    ]
    return reduce(DataFrame.unionByName, parts)


def delete_counts(games: DataFrame, plays: DataFrame, predictions: DataFrame,
                  game_ids: DataFrame) -> DataFrame:
    """Rows before, deleted and after per table when ``game_ids`` are removed
    with their plays and predictions (exact repeats counted)."""
    ids = game_ids.select(F.col("game_id").cast("string").alias("_gid")).distinct() \
        .withColumn("_hit", F.lit(True))

    def counts(df, name):
        hit = df.select("game_id").join(ids, F.col("game_id") == F.col("_gid"), "left")
        return hit.agg(F.lit(name).alias("table_name"),
                       F.count(F.lit(1)).alias("rows_before"),
                       F.count_if(F.coalesce(F.col("_hit"), F.lit(False))).alias("rows_deleted"))
    out = reduce(DataFrame.unionByName, [counts(games, "games"), counts(plays, "plays"),
                                         counts(predictions, "predictions")])
    return out.withColumn("rows_after", F.col("rows_before") - F.col("rows_deleted"))
