"""Batch ingest: landed scoreboard and summary fetches into ``games`` and
``plays``, audited in ``ingest_runs``.

The whole worklist is one set-based job: documents are picked and parsed once
(checkpointed, so a lost executor does not re-parse them), games and plays are
flattened from them, and each table gets one bucket-scoped merge. A failed
event does not stop the others: every good event is loaded, the run is marked
``failed`` and its unloadable fetches are quarantined with the reason.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline import schemas
from courtline.operators import normalize as nz
from courtline.session import checkpoint_root
from courtline.sources import feed
from courtline.sources.fetch import feed_worklist, land_documents
from courtline.sources.tables import Tables
from courtline.sources.warehouse import Warehouse

RESULT_SCHEMA = "requested_events int, successful_events int, total_plays int, status string"


def _run_row(spark: SparkSession, **values) -> DataFrame:
    row = {f.name: values.get(f.name) for f in schemas.INGEST_RUNS}
    return spark.createDataFrame([row], schemas.INGEST_RUNS)


def ingest_feed(spark: SparkSession, landing_dir: str, warehouse: Warehouse,
                start_date: str | None = None, end_date: str | None = None,
                event_ids: list[str] | DataFrame | None = None,
                days: DataFrame | None = None, today: str | dt.date | None = None,
                run_id: str | None = None) -> DataFrame:
    """Load the worklist's current documents and return the run's counters.

    ``days`` may be given directly (a frame of ``game_day`` dates) instead of a
    start and end date. Raises after closing the run as ``failed`` if a write
    fails; a missing or unloadable event only marks the run ``failed``.
    """
    checkpoint_root(spark)
    warehouse.ensure_tables(("games", "plays", "ingest_runs", "quarantine"))
    land = Tables(spark, landing_dir)
    if days is None:
        days = (feed.backfill_days(spark, start_date, end_date) if start_date
                else spark.createDataFrame([], "game_day date"))
    worklist = feed.event_worklist(land.scoreboards, event_ids, days,
                                   today or dt.date.today()).select("event_id").checkpoint()
    return _load(spark, warehouse, land.summaries, worklist, days, run_id)


def _load(spark: SparkSession, warehouse: Warehouse, summaries: DataFrame, worklist: DataFrame,
          days: DataFrame, run_id: str | None = None) -> DataFrame:
    """Load the current documents of the worklist's events as one audited run."""
    source = feed.run_source(days).first()["source"]
    requested = worklist.count()
    run_id = run_id or str(uuid.uuid4())
    started = dt.datetime.now(dt.timezone.utc)
    warehouse.append("ingest_runs", _run_row(
        spark, run_id=run_id, started_at=started, source=source, requested_events=requested,
        successful_events=0, total_plays=0, status="running"))
    successful, total_plays, status, error = 0, 0, "failed", None
    try:
        wanted = summaries.join(worklist, "event_id", "left_semi")
        docs = feed.current_documents(wanted).checkpoint()
        counts = docs.agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(feed.play_count()).alias("plays")).first()
        successful, total_plays = counts["n"], int(counts["plays"] or 0)
        warehouse.quarantine(feed.quarantine_fetches(wanted), run_id)
        written_at = F.lit(dt.datetime.now(dt.timezone.utc))
        warehouse.merge("games", nz.normalize_games(docs), written_at)
        warehouse.merge("plays", nz.dedupe_plays(nz.normalize_plays(docs)), written_at)
        status = "success" if successful == requested else "failed"
        if status == "failed":
            error = f"{requested - successful} of {requested} events had no loadable summary"
    except Exception as exc:
        error = f"{type(exc).__name__}: {exc}"[:2000]
        raise
    finally:
        warehouse.append("ingest_runs", _run_row(
            spark, run_id=run_id, started_at=started,
            finished_at=dt.datetime.now(dt.timezone.utc), source=source,
            requested_events=requested, successful_events=successful, total_plays=total_plays,
            status=status, error=error))
    return spark.createDataFrame([(requested, successful, total_plays, status)], RESULT_SCHEMA)


def backfill_feed(spark: SparkSession, landing_dir: str, warehouse: Warehouse, days: DataFrame,
                  fetch: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Load ``days`` (``game_day`` dates) from the feed and nothing else: fetch their
    scoreboards, discover the events on them, fetch and land the summaries, and load
    games and plays as one audited run.

    ``fetch`` turns a worklist of (kind, key) into fetched rows, as
    :func:`courtline.sources.fetch.fetch_documents` does. Returns one row for each
    document requested: kind, doc_key, outcome (``loaded``, ``failed`` or
    ``unparseable``) and items (a board's events, a summary's plays). A bad document
    is quarantined and never stops the others.
    """
    checkpoint_root(spark)
    warehouse.ensure_tables(("games", "plays", "ingest_runs", "quarantine"))
    boards, _ = land_documents(fetch(feed_worklist(days, None)), landing_dir)
    listed = feed.scoreboard_event_ids(boards).checkpoint()
    events = listed.select("event_id").distinct().checkpoint()
    _, summaries = land_documents(fetch(feed_worklist(None, events)), landing_dir)
    run_id = str(uuid.uuid4())
    # a board is quarantined by its day, as it has no event
    bad_boards = boards.select("fetch_id", F.col("game_day").alias("event_id"), "payload",
                               F.lit(None).cast("string").alias("error"))
    warehouse.quarantine(feed.quarantine_fetches(bad_boards), run_id)
    _load(spark, warehouse, summaries, events, days, run_id)

    def outcome(failed: Column) -> Column:
        return (F.when(failed | F.col("payload").isNull(), "failed")
                .when(~feed.is_object(F.col("payload")), "unparseable").otherwise("loaded"))

    found = listed.groupBy("fetch_id").agg(F.count_distinct("event_id").alias("items"))
    plays = feed.opened(summaries.where(feed.good_fetch())).select(
        "fetch_id", feed.play_count().alias("items"))
    results = [
        rows.join(items, "fetch_id", "left").select(
            F.lit(kind).alias("kind"), F.col(key).alias("doc_key"), outcome(failed).alias("outcome"),
            F.coalesce("items", F.lit(0)).cast("int").alias("items"))
        for kind, key, rows, items, failed in (
            ("scoreboard", "game_day", boards, found, F.lit(False)),
            ("summary", "event_id", summaries, plays, F.col("error").isNotNull()))]
    return results[0].unionByName(results[1])
