"""Values no feed should send: each gives NULL or a quarantined document, never a
failed job. All of them are made up."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from courtline.operators.latency import PERCENTILES, latency_percentiles_approx
from courtline.session import scratch_path
from courtline.sources import feed
from courtline.sources.snapshot import read_snapshot_plays

SUMMARIES = "fetch_id long, event_id string, fetched_at timestamp, payload string, error string"


def _summaries(spark, payloads):
    return spark.createDataFrame(
        [(i, f"e{i}", dt.datetime(2025, 1, 1), p, None) for i, p in enumerate(payloads)], SUMMARIES)


def test_what_counts_as_a_document(spark):
    payloads = ['{"a":1} xyz', '{"a":1}{"b":2}', '{"a":1},{"b":2}', "[1]", "5", "{", "", None,
                '{"a":1,"a":2}', " {} ", '{"plays":[]}', "{}] x", "{}][{}", "{},0][{}"]
    reasons = {r.fetch_id: r.reason for r in feed.quarantine_fetches(_summaries(spark, payloads)).collect()}
    assert reasons == {**dict.fromkeys([0, 1, 2, 5, 6, 11, 12, 13], "unparseable"), 3: "not_object",
                       4: "not_object", 7: "missing_payload"}


def test_numbers_with_type_letters_are_text(spark):
    path = scratch_path(spark, "snapshot")
    fields = ["25d", "25f", "98.0", "1e2", "NaN", "x", "", "-3"]
    lines = ["game_id,sequence_number,period,clock_display,seconds_remaining,home_score,away_score,"
             "score_margin,home_win_probability,play_type_text,text"]
    lines += [f"g{i},{f},1,,,,,,{f},," for i, f in enumerate(fields)]
    spark.createDataFrame([("\n".join(lines),)], "value string").coalesce(1).write.text(path)
    rows = {r.game_id: r for r in read_snapshot_plays(spark, path).collect()}
    assert [rows[f"g{i}"].sequence_number for i in range(8)] == [None, None, 98, 100, None, None, None, -3]
    assert [rows[f"g{i}"].home_win_probability for i in range(3)] == [None, None, 98.0]


@pytest.mark.parametrize("sizes", [[1, 2, 3, 39, 58, 78, 1000, 50_000]])
def test_approximate_percentiles_keep_their_rank(spark, sizes):
    log = spark.createDataFrame([(f"r{n}", n) for n in sizes], "run_id string, n int").select(
        "run_id", F.explode(F.expr("cast(sequence(0, n - 1) AS array<double>)")).alias("latency_ms"),
        F.lit(True).alias("ok")).repartition(4)
    rows = {r.run_id: r for r in latency_percentiles_approx(log).collect()}
    for n in sizes:
        for name, q in PERCENTILES.items():  # the latency is its own rank
            assert abs(rows[f"r{n}"][name] - q * (n - 1)) <= max(0.01 * n, 0.5), (n, name)
