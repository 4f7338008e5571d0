"""Fetch feed documents on executors and land them raw.

A worklist of keys (scoreboard days or event ids) is spread over tasks; each
task calls the feed for its keys with a timeout and a bounded number of
retries, and emits one row per key: the raw text, or the error of the last
attempt. ``land_documents`` stores these rows in the landing tables before
anything reads them, so downstream jobs never call the feed again.

The transport is injectable (``(url, params, timeout) -> (status, text)``) so
the job can run against a recorded or simulated feed.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.schemas import TABLES
from courtline.session import scratch_path
from courtline.sources.tables import table_path

Transport = Callable[[str, dict, float], tuple[int, str]]

TIMEOUT_SECONDS = 30.0
RETRIES = 3
RETRY_DELAY_SECONDS = 5.0

LANDED_SCHEMA = ("kind string, key string, fetched_at timestamp, payload string, "
                 "error string, attempts int")


def http_transport(url: str, params: dict, timeout: float) -> tuple[int, str]:
    """Plain HTTPS GET; returns (status, body text)."""
    full = f"{url}?{urllib.parse.urlencode(params)}"
    try:
        with urllib.request.urlopen(full, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as exc:
        return exc.code, ""


def document_fetcher(base_url: str, transport: Transport = http_transport,
                     timeout: float = TIMEOUT_SECONDS, retries: int = RETRIES,
                     retry_delay: float = RETRY_DELAY_SECONDS
                     ) -> Callable[[str, str], tuple[str | None, str | None, int]]:
    """A function from (kind, key) to (text, error, attempts) that asks the feed.

    It is defined inside so that it ships to tasks by value: executors need only the
    transport, not this package.
    """
    def fetch_one(kind: str, key: str) -> tuple[str | None, str | None, int]:
        error = None
        for attempt in range(1, retries + 2):
            try:
                if kind == "scoreboard":
                    url, params = f"{base_url}/scoreboard", {"dates": key}
                else:
                    url, params = f"{base_url}/summary", {"event": key}
                status, text = transport(url, params, timeout)
                if 200 <= status < 300:
                    return text, None, attempt
                error = f"HTTPError: {status}"
            except Exception as exc:
                error = f"{type(exc).__name__}: {exc}"
            if attempt <= retries:
                time.sleep(retry_delay)
        return None, error, retries + 1

    return fetch_one


def fetch_documents(worklist: DataFrame, base_url: str, transport: Transport = http_transport,
                    timeout: float = TIMEOUT_SECONDS, retries: int = RETRIES,
                    retry_delay: float = RETRY_DELAY_SECONDS,
                    tasks: int | None = None) -> DataFrame:
    """Land one row per (kind, key) of ``worklist``.

    ``kind`` is ``scoreboard`` (key ``yyyyMMdd``) or ``summary`` (key = event
    id); ``base_url`` is the feed's API root, under which the ``scoreboard``
    and ``summary`` endpoints live. Keys are spread over ``tasks`` partitions so the feed is called in
    parallel, one request at a time per task.
    """
    keys = worklist.select(F.col("kind").cast("string"), F.col("key").cast("string")).distinct()
    n = tasks or int(worklist.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = keys.repartition(n, "kind", "key")

    fetch_one = document_fetcher(base_url, transport, timeout, retries, retry_delay)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for kind, key in zip(pdf["kind"], pdf["key"]):
                text, error, attempts = fetch_one(kind, key)
                out.append((kind, key, pd.Timestamp(dt.datetime.now(dt.timezone.utc)
                                                     .replace(tzinfo=None)),
                            text, error, attempts))
            yield pd.DataFrame(out, columns=["kind", "key", "fetched_at", "payload", "error",
                                             "attempts"])

    return keys.mapInPandas(run, LANDED_SCHEMA)


def land_documents(fetched: DataFrame, landing_dir: str) -> tuple[DataFrame, DataFrame]:
    """Store fetched documents in the landing tables ``scoreboards`` and
    ``summaries`` under new fetch ids; returns the rows added to each.

    The fetched rows are written down first: that is the only time they are
    computed, so each document is requested once. A failed scoreboard is landed
    without a payload.
    """
    spark = fetched.sparkSession
    path = scratch_path(spark, "fetched")
    fetched.write.parquet(path)
    last = 0
    for name in ("scoreboards", "summaries"):
        try:
            landed = spark.read.schema(TABLES[name]).parquet(table_path(landing_dir, name))
            last = max(last, landed.agg(F.max("fetch_id")).first()[0] or 0)
        except AnalysisException:
            continue  # nothing has landed there yet
    rows = spark.read.schema(LANDED_SCHEMA).parquet(path).withColumn(
        "fetch_id", F.monotonically_increasing_id() + last + 1)
    numbered = f"{path}-numbered"
    rows.write.parquet(numbered)
    rows = spark.read.schema(rows.schema).parquet(numbered)
    boards = rows.where("kind = 'scoreboard'").withColumnRenamed("key", "game_day").select(
        *TABLES["scoreboards"].fieldNames())
    summaries = rows.where("kind = 'summary'").withColumnRenamed("key", "event_id").select(
        *TABLES["summaries"].fieldNames())
    for name, added in (("scoreboards", boards), ("summaries", summaries)):
        added.write.mode("append").parquet(table_path(landing_dir, name))
    return boards, summaries


def feed_worklist(days: DataFrame | None, event_ids: DataFrame | None) -> DataFrame:
    """(kind, key) rows: a scoreboard per day and a summary per event id."""
    parts = []
    if days is not None:
        parts.append(days.select(F.lit("scoreboard").alias("kind"),
                                 F.date_format("game_day", "yyyyMMdd").alias("key")))
    if event_ids is not None:
        parts.append(event_ids.select(F.lit("summary").alias("kind"),
                                      F.col("event_id").cast("string").alias("key")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
