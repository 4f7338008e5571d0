"""From dates alone to stored plays, against a made-up feed."""

import json
import os

from pyspark.sql import functions as F

from courtline.plans.ingest import backfill_feed
from courtline.session import scratch_path
from courtline.sources.feed import backfill_days
from courtline.sources.fetch import fetch_documents
from courtline.sources.warehouse import Warehouse


def _feed(log):
    """Answers requests for two days with three games and notes each in ``log``."""
    boards = {"20250101": {"events": [{"id": "1"}, {"id": 2}, {"id": "1"}]},
              "20250102": {"events": [{"id": "3"}]}}

    def transport(url, params, timeout):
        key = next(iter(params.values()))
        with open(log, "a") as f:
            f.write(f"{key}\n")
        if url.endswith("/scoreboard"):
            return (200, json.dumps(boards[key])) if key in boards else (503, "")
        if key == "3":
            return 200, "{"
        plays = [{"id": f"{key}-{i}", "homeScore": i, "awayScore": 0} for i in range(5)]
        return 200, json.dumps({"header": {"id": key}, "plays": plays})

    return transport


def test_dates_to_stored_plays(spark, tmp_path):
    log, landing = str(tmp_path / "requests"), scratch_path(spark, "landing")
    wh = Warehouse(spark, scratch_path(spark, "wh"))
    transport = _feed(log)

    def fetch(worklist):
        return fetch_documents(worklist, "https://feed.invalid", transport, retries=0, retry_delay=0)

    found = backfill_feed(spark, landing, wh, backfill_days(spark, "2025-01-01", "2025-01-03"), fetch)
    for _ in range(2):  # reading the result again requests nothing
        assert sorted(map(tuple, found.collect())) == [
            ("scoreboard", "20250101", "loaded", 2), ("scoreboard", "20250102", "loaded", 1),
            ("scoreboard", "20250103", "failed", 0), ("summary", "1", "loaded", 5),
            ("summary", "2", "loaded", 5), ("summary", "3", "unparseable", 0)]
    with open(log) as f:
        assert sorted(f.read().split()) == ["1", "2", "20250101", "20250102", "20250103", "3"]
    assert wh.read("plays").count() == 10 and wh.read("games").count() == 2
    assert {r.event_id: r.reason for r in wh.read("quarantine").collect()} == {
        "20250103": "missing_payload", "3": "unparseable"}
    statuses = [r.status for r in wh.read("ingest_runs").collect()]
    assert sorted(statuses) == ["failed", "running"]
    backfill_feed(spark, landing, wh, backfill_days(spark, "2025-01-01"), fetch)
    ids = spark.read.parquet(f"{landing}/scoreboards.parquet").select("fetch_id").unionAll(
        spark.read.parquet(f"{landing}/summaries.parquet").select("fetch_id"))
    assert ids.agg(F.count("fetch_id") == F.count_distinct("fetch_id")).first()[0] and ids.count() == 9
    assert os.path.exists(log)
