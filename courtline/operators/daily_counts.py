"""Distinct scored plays by day, from summaries of bounded size that are kept."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Sketch size as a power of two: 32 KB a day, with a relative error of about 0.6%.
SKETCH_BITS = 15
SUMMARIES = "day date, predictions long, sketch binary, sketch_to_date binary"


def update_daily_summaries(predictions: DataFrame, path: str) -> None:
    """Add to the folder ``path`` a summary of each UTC day after the last one it holds:
    the day's number of rows, a sketch of its distinct plays and one of all plays so far.

    Only rows of new days are read, so run it when a day is over. New days are
    written as one file: an interrupted run leaves none of them and can be repeated.
    One writer at a time.
    """
    spark = predictions.sparkSession
    spark.createDataFrame([], SUMMARIES).write.mode("ignore").parquet(path)
    kept = spark.read.schema(SUMMARIES).parquet(path)
    last = kept.agg(F.max("day")).first()[0]
    if last is not None:
        following = dt.datetime.combine(last + dt.timedelta(days=1), dt.time())
        predictions = predictions.where(F.col("scored_at") >= F.lit(following.isoformat(" ")).cast("timestamp"))
    days = predictions.where(F.col("scored_at").isNotNull()).groupBy(
        F.to_date("scored_at").alias("day")).agg(
        F.count(F.lit(1)).alias("predictions"),
        F.hll_sketch_agg(F.to_json(F.array("game_id", "play_id")), SKETCH_BITS).alias("sketch"))
    so_far = kept.where(F.col("day") == F.lit(last)).select("day", F.lit(None).cast("long").alias("predictions"),
                                                           F.col("sketch_to_date").alias("sketch"))
    # one row a calendar day, so a single task can add them up in order
    order = Window.partitionBy(F.lit(0)).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    (days.unionByName(so_far).withColumn("sketch_to_date", F.hll_union_agg("sketch").over(order))
     .where(F.col("predictions").isNotNull()).coalesce(1).write.mode("append").parquet(path))


def daily_distinct_counts(spark: SparkSession, path: str) -> DataFrame:
    """For each day kept in ``path``: its exact number of predictions, and about how many
    different plays were scored on it and up to it."""
    return spark.read.schema(SUMMARIES).parquet(path).select(
        "day", "predictions",
        F.hll_sketch_estimate("sketch").cast("double").alias("scored_plays"),
        F.hll_sketch_estimate("sketch_to_date").cast("double").alias("scored_plays_to_date"))
