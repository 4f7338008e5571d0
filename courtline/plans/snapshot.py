"""Snapshot export for the report app, and reading a snapshot back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtline.operators.predictions import play_log
from courtline.session import scratch_path
from courtline.sources import snapshot
from courtline.sources.tables import Tables


def export_snapshot(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write both snapshot files (to a fresh folder unless ``out_dir`` is given)
    and return the plays file as written, read back."""
    tb = Tables(spark, base_dir)
    out = out_dir or scratch_path(spark, "snapshot")
    snapshot.write_snapshot(tb.games, snapshot.snapshot_plays(
        play_log(tb.plays, tb.predictions, extra_columns=["seconds_remaining"])),
                            out)
    return snapshot.read_snapshot_plays(spark, f"{out}/plays_with_predictions.csv")


def read_snapshot(spark: SparkSession, snapshot_dir: str) -> tuple[DataFrame, DataFrame]:
    """(games, plays) of a snapshot folder, typed."""
    return (snapshot.read_snapshot_games(spark, f"{snapshot_dir}/games.csv"),
            snapshot.read_snapshot_plays(spark, f"{snapshot_dir}/plays_with_predictions.csv"))
