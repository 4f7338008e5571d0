"""Landed feed fetches: which are loadable, which version is current, and
what the scoreboards list.

A landed fetch is one row with the raw JSON text. It is *good* when the fetch
did not fail and its text is one JSON object; an empty object ``{}`` is good,
and so is one that repeats a key. A document's plays are taken out as texts and
parsed one by one, so its length is not bounded by what one parsed value may
hold. Only a single text value of over 20 million characters can't be read; its
document counts as unparseable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators.common import with_position

#: A JSON object starts with ``{`` after optional JSON whitespace.
_OBJECT_START = r"^[ \t\r\n]*\{"


def is_json(text: Column) -> Column:
    """True when ``text`` is one JSON value with nothing behind it."""
    # a text that closes the array itself ends both of them at the same length
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.coalesce(alone & followed, F.lit(False))


def is_object(text: Column) -> Column:
    """True when ``text`` is one JSON object."""
    return is_json(text) & F.coalesce(text.rlike(_OBJECT_START), F.lit(False))


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let parsed JSON objects repeat a key (the last one counts), as the feed's do."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def opened(documents: DataFrame) -> DataFrame:
    """(event_id, fetch_id, fetched_at, header, plays) of good documents: the header
    as VARIANT, the elements of ``plays`` as JSON texts (NULL without such an array)."""
    allow_repeated_keys(documents.sparkSession)
    parts = F.from_json("payload", "header string, plays array<string>")
    # a null element comes out as NULL, and its text is null
    texts = F.transform("_parts.plays", lambda play: F.coalesce(play, F.lit("null")))
    return documents.withColumn("_parts", parts).select(
        "event_id", "fetch_id", "fetched_at",
        F.try_parse_json("_parts.header").alias("header"), texts.alias("plays"))


def play_count() -> Column:
    """Length of a document's plays array, 0 without one."""
    return F.when(F.col("plays").isNotNull(), F.size("plays")).otherwise(0)


def good_fetch() -> Column:
    return F.col("error").isNull() & is_object(F.col("payload"))


def quarantine_fetches(summaries: DataFrame) -> DataFrame:
    """Summary fetches that cannot be loaded, with the first reason that applies."""
    payload = F.col("payload")
    reason = (F.when(F.col("error").isNotNull(), F.lit("fetch_error"))
              .when(payload.isNull(), F.lit("missing_payload"))
              .when(~is_json(payload), F.lit("unparseable"))
              .when(~payload.rlike(_OBJECT_START), F.lit("not_object")))
    return (summaries.select("fetch_id", "event_id", reason.alias("reason"), "error")
            .where(F.col("reason").isNotNull()))


def latest_summaries(summaries: DataFrame) -> DataFrame:
    """Per event, the newest good fetch (latest ``fetched_at``, then greatest
    ``fetch_id``) and how many good and total fetches it has."""
    agg = summaries.groupBy("event_id").agg(
        F.max(F.when(good_fetch(), F.struct("fetched_at", "fetch_id"))).alias("_n"),
        F.count_if(good_fetch()).alias("good_fetches"),
        F.count(F.lit(1)).alias("all_fetches"))
    return agg.where(F.col("good_fetches") > 0).select(
        "event_id", F.col("_n.fetch_id").alias("fetch_id"),
        F.col("_n.fetched_at").alias("fetched_at"), "good_fetches", "all_fetches")


def current_documents(summaries: DataFrame) -> DataFrame:
    """The documents ingest loads: the newest good one of each event, ``opened``.

    It is picked with a ``max_by`` aggregate that carries the text, so older
    versions are dropped in every task before anything is shuffled, and only
    current documents are taken apart.
    """
    version = F.struct("fetched_at", "fetch_id")
    best = summaries.where(good_fetch()).groupBy("event_id").agg(
        F.max_by(F.struct("fetch_id", "fetched_at", "payload"), version).alias("_b"))
    return opened(best.select("event_id", "_b.*"))


def ingest_totals(summaries: DataFrame) -> DataFrame:
    """Events requested and loadable, plays they carry, and failed fetches."""
    events = summaries.agg(F.count_distinct("event_id").alias("requested_events"),
                           F.count_if(~good_fetch()).alias("failed_fetches"))
    docs = current_documents(summaries).agg(
        F.count(F.lit(1)).alias("successful_events"),
        F.sum(play_count()).alias("total_plays"))
    return events.crossJoin(docs).select(
        "requested_events", "successful_events",
        F.coalesce(F.col("total_plays"), F.lit(0)).cast("bigint").alias("total_plays"),
        "failed_fetches")


def day_text(day: Column) -> Column:
    """A date as the feed's ``yyyyMMdd`` day key."""
    return F.date_format(day, "yyyyMMdd")


def backfill_days(spark: SparkSession, start_date: str | dt.date | Column,
                  end_date: str | dt.date | Column | None = None) -> DataFrame:
    """Every day from ``start_date`` to ``end_date`` inclusive (end defaults to
    start); no rows when start is after end. Bounds may be columns of a
    one-row frame's values passed as literals or expressions."""
    def as_col(v):
        return v if isinstance(v, Column) else F.to_date(F.lit(str(v)))
    start = as_col(start_date)
    end = as_col(end_date if end_date is not None else start_date)
    one = spark.range(1)
    return (one.select(start.alias("_s"), end.alias("_e")).where(F.col("_s") <= F.col("_e"))
            .select(F.explode(F.sequence("_s", "_e")).alias("game_day")))


def scoreboard_event_ids(scoreboards: DataFrame) -> DataFrame:
    """(fetch_id, game_day, event_id) for each distinct id on each parseable board.

    Numeric ids become their decimal text; text ids are kept exactly.
    """
    allow_repeated_keys(scoreboards.sparkSession)
    boards = scoreboards.where(is_object(F.col("payload"))).select(
        "fetch_id", "game_day",
        F.try_variant_get(F.try_parse_json("payload"), "$.events", "array<variant>").alias("_ev"))
    ids = boards.select("fetch_id", "game_day", F.explode("_ev").alias("_e")).select(
        "fetch_id", "game_day", F.try_variant_get("_e", "$.id", "string").alias("event_id"))
    return ids.where(F.col("event_id").isNotNull()).distinct()


def missing_scoreboard_days(scoreboards: DataFrame, days: DataFrame) -> DataFrame:
    """Days of ``days`` without a usable (parseable object) scoreboard, with the
    number of unusable fetches for each."""
    per_day = scoreboards.groupBy("game_day").agg(
        F.count_if(is_object(F.col("payload"))).alias("_usable"),
        F.count_if(~is_object(F.col("payload"))).alias("_bad"))
    keyed = days.withColumn("_key", day_text(F.col("game_day")))
    joined = keyed.join(per_day.withColumnRenamed("game_day", "_key"), "_key", "left")
    return joined.where(F.coalesce(F.col("_usable"), F.lit(0)) == 0).select(
        "game_day", F.coalesce(F.col("_bad"), F.lit(0)).cast("bigint").alias("bad_fetches"))


def event_worklist(scoreboards: DataFrame, event_ids: DataFrame | list[str] | None,
                   days: DataFrame, today: str | dt.date) -> DataFrame:
    """The distinct event ids an ingest run loads, numbered in text order.

    Explicit ids plus the ids on scoreboards of the requested days; when that
    is empty, the ids on today's scoreboards. The fallback is decided inside
    the plan (no driver round trip).
    """
    spark = scoreboards.sparkSession
    if event_ids is None:
        explicit = spark.createDataFrame([], "event_id string")
    elif isinstance(event_ids, DataFrame):
        explicit = event_ids.select(F.col("event_id").cast("string"))
    else:
        explicit = spark.createDataFrame([(str(e),) for e in event_ids], "event_id string")
    listed = scoreboard_event_ids(scoreboards)
    wanted = days.select(day_text(F.col("game_day")).alias("game_day"))
    primary = explicit.unionByName(
        listed.join(wanted, "game_day", "left_semi").select("event_id")).distinct()
    today_key = day_text(F.to_date(F.lit(str(today))))
    fallback = listed.where(F.col("game_day") == today_key).select("event_id").distinct()
    empty = primary.agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 0)
    ids = primary.unionByName(fallback.crossJoin(empty).select("event_id"))
    return with_position(ids, [F.col("event_id").asc()])


def run_source(days: DataFrame) -> DataFrame:
    """The audit log's ``source``: requested days as ISO dates joined by
    commas, or ``event_ids`` when no days were requested."""
    joined = days.agg(F.array_join(F.sort_array(F.collect_list(
        F.date_format("game_day", "yyyy-MM-dd"))), ",").alias("source"))
    return joined.select(F.when(F.col("source") == "", F.lit("event_ids"))
                         .otherwise(F.col("source")).alias("source"))
