"""Jobs over landed feed fetches: discovery, quarantine, current documents and
their normalized games and plays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators import normalize as nz
from courtline.operators import repair as rp
from courtline.sources import feed
from courtline.sources.tables import Tables


def _docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.current_documents(Tables(spark, base_dir).summaries)


def scoreboard_span(scoreboards: DataFrame) -> DataFrame:
    """Every day from the first to the last landed scoreboard day."""
    day = F.when(F.col("game_day").rlike("^[0-9]{8}$"),
                 F.to_date(F.try_to_timestamp(F.col("game_day"), F.lit("yyyyMMdd"))))
    bounds = scoreboards.agg(F.min(day).alias("_s"), F.max(day).alias("_e"))
    return bounds.where(F.col("_s") <= F.col("_e")).select(
        F.explode(F.sequence("_s", "_e")).alias("game_day"))


def backfill_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """The days a backfill of the whole landed span asks for."""
    return scoreboard_span(Tables(spark, base_dir).scoreboards)


def latest_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.latest_summaries(Tables(spark, base_dir).summaries)


def quarantine_fetches(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.quarantine_fetches(Tables(spark, base_dir).summaries)


def ingest_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.ingest_totals(Tables(spark, base_dir).summaries)


def scoreboard_event_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.scoreboard_event_ids(Tables(spark, base_dir).scoreboards)


def missing_scoreboard_days(spark: SparkSession, base_dir: str, start_date: str | None = None,
                            end_date: str | None = None) -> DataFrame:
    """Days without a usable board; by default over the whole landed span."""
    boards = Tables(spark, base_dir).scoreboards
    days = (feed.backfill_days(spark, start_date, end_date) if start_date
            else scoreboard_span(boards))
    return feed.missing_scoreboard_days(boards, days)


def event_worklist(spark: SparkSession, base_dir: str, event_ids: list[str] | None = None,
                   start_date: str | None = None, end_date: str | None = None,
                   today: str | dt.date | None = None) -> DataFrame:
    """The ingest worklist; by default every landed scoreboard day plus every
    event with a landed summary, so the whole landing area is loaded."""
    tb = Tables(spark, base_dir)
    days = (feed.backfill_days(spark, start_date, end_date) if start_date
            else scoreboard_span(tb.scoreboards))
    ids = event_ids if event_ids is not None else tb.summaries.select("event_id").distinct()
    return feed.event_worklist(tb.scoreboards, ids, days, today or dt.date.today())


def extract_teams(spark: SparkSession, base_dir: str) -> DataFrame:
    return nz.extract_teams(_docs(spark, base_dir))


def normalize_games(spark: SparkSession, base_dir: str) -> DataFrame:
    return nz.normalize_games(_docs(spark, base_dir))


def explode_plays(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = nz.explode_plays(_docs(spark, base_dir))
    return rows.select("game_id", "sequence_number", F.to_json("play").alias("play_json"))


def normalize_plays(spark: SparkSession, base_dir: str) -> DataFrame:
    return nz.normalize_plays(_docs(spark, base_dir))


def clock_seconds(spark: SparkSession, base_dir: str) -> DataFrame:
    return nz.normalize_plays(_docs(spark, base_dir)).select(
        "game_id", "sequence_number", "clock_display", "period", "seconds_remaining")


def correction_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    tb = Tables(spark, base_dir)
    return nz.correction_diff(tb.plays, nz.normalize_plays(feed.current_documents(tb.summaries)))


def repair_plays(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.repair_plays(Tables(spark, base_dir).plays)
