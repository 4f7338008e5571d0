"""Hand-worked cases: small frames built here, including odd rows, with the
values worked out by hand."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from courtline.operators import evaluation as ev
from courtline.operators import features as fe
from courtline.operators import games as g
from courtline.operators import latency as la
from courtline.operators import reports as r
from courtline.schemas import GAME_STATES, PLAYS, PREDICTIONS, REQUEST_LOG

T0 = dt.datetime(2025, 11, 5, 0, 0)


def plays_frame(spark, rows):
    """rows: (game_id, play_id, seq, home, away, clock, period, seconds)"""
    full = []
    for gid, pid, seq, h, a, clock, period, secs in rows:
        margin = None if h is None or a is None else h - a
        full.append((gid, pid, seq, period, clock, secs, h, a, margin, False, None, "1", "x",
                     "text", "{}", T0))
    return spark.createDataFrame(full, PLAYS)


def test_lead_changes_example(spark):
    # margins 0, 2, -1, 0, 2, -1 (home - away); a row without scores is skipped
    margins = [(0, 0), (2, 0), (0, 1), (None, 3), (1, 1), (3, 1), (1, 2)]
    rows = [("g1", f"p{i}", i + 1, h, a, "1:00", 1, 100) for i, (h, a) in enumerate(margins)]
    plays = plays_frame(spark, rows)
    assert g.lead_changes(plays).first()["lead_changes"] == 2
    assert g.lead_changes(plays, through_ties=True).first()["lead_changes"] == 3


def test_play_order_breaks_ties_on_play_id(spark):
    # two plays share sequence 3 (a stale one); play id decides which is last
    rows = [("g1", "a", 1, 0, 0, "12:00", 1, 2880), ("g1", "b", 3, 10, 2, "1:00", 4, 60),
            ("g1", "c", 3, 12, 2, "0:30", 4, 30)]
    fs = g.final_scores(plays_frame(spark, rows)).first()
    assert (fs["final_home_score"], fs["final_away_score"]) == (12, 2)


def test_final_scores_label_skips_sub_minute_plays(spark):
    rows = [("g1", "a", 1, 2, 0, "1:00", 4, 60), ("g1", "b", 2, 2, 3, "0:05.1", 4, None)]
    fs = g.final_scores(plays_frame(spark, rows)).first()
    assert (fs["final_home_score"], fs["final_away_score"]) == (2, 3)
    assert (fs["label_home_score"], fs["label_away_score"]) == (2, 0)


def eval_rows(spark):
    return spark.createDataFrame(
        [("m", "g", "p1", 0.1, 0), ("m", "g", "p2", 0.5, 0), ("m", "g", "p3", 0.5, 1),
         ("m", "g", "p4", 0.9, 1)], "model_path string, game_id string, play_id string, p double, y int")


def test_metric_examples(spark):
    rows = eval_rows(spark)
    assert math.isclose(ev.brier_score(rows).first()["brier_score"], 0.13)
    assert round(ev.log_loss(rows).first()["log_loss"], 6) == 0.399254
    auc = ev.roc_auc(rows).first()
    assert (auc["positives"], auc["negatives"], auc["roc_auc"]) == (2, 2, 0.875)
    cal = ev.calibration_accuracy(ev.calibration_bins(rows)).first()
    assert math.isclose(cal["calibration_accuracy"], 0.95)


def test_auc_is_null_without_both_classes(spark):
    rows = eval_rows(spark).where("y = 1")
    assert ev.roc_auc(rows).first()["roc_auc"] is None
    assert ev.roc_auc_binned(rows).first()["roc_auc_approx"] is None


def test_bins_are_right_closed(spark):
    ps = [0.0, 0.1, 0.3, 0.5, 1.0, 0.30000000000000004, 0.9999]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r["b"] for r in df.select(ev.probability_bin(F.col("p")).alias("b")).collect()]
    assert got == [0, 0, 2, 4, 9, 2, 9]


def test_latency_percentile_rule(spark):
    def log(run, lats, ok=True):
        return [(run, i + 1, T0 + dt.timedelta(seconds=i), float(x), ok, 200)
                for i, x in enumerate(lats)]
    rows = log("a", [40, 10, 30, 20]) + log("b", [20, 10]) + log("c", [5], ok=False)
    out = {x["run_id"]: x for x in la.latency_summary(spark.createDataFrame(rows, REQUEST_LOG))
           .collect()}
    assert out["a"]["p50_ms"] == 30.0 and out["b"]["p50_ms"] == 10.0
    assert out["a"]["p99_ms"] == 40.0 and out["a"]["max_ms"] == 40.0
    assert out["a"]["mean_ms"] == 25.0
    c = out["c"]
    assert (c["successes"], c["failures"], c["p50_ms"], c["mean_ms"], c["throughput_rps"]) == \
        (0, 1, 0.0, 0.0, 0.0)
    # run a: starts at 0..3 s, last ends at 3 s + 20 ms
    assert math.isclose(out["a"]["elapsed_seconds"], 3.02)


def test_state_features_example(spark):
    rows = [(1, T0, 4, 300, 98, 95, False), (2, T0, 4, 0, 98, 95, None),
            (3, T0, 9, 10, 1, 1, None), (4, T0, None, 10, 1, 1, True),
            (5, T0, 1, 2881, -1, 0, False)]
    states = spark.createDataFrame(rows, GAME_STATES)
    feats = {x["request_id"]: x for x in fe.state_features(states).collect()}
    assert sorted(feats) == [1, 2]
    assert list(feats[1].asDict().values())[1:] == [4, 300, 98, 95, 3, 3, 193, 0.6, 1, 0, 1, 0]
    assert feats[2]["score_margin_per_minute"] == 180.0
    errs = {x["request_id"]: x["errors"] for x in fe.validate_states(states).collect()}
    assert errs[3] == ["period"] and errs[4] == ["period"]
    assert errs[5] == ["seconds_remaining", "home_score"]


def test_warehouse_overview_example(spark):
    games = spark.createDataFrame([("g1",), ("g2",)], "game_id string")
    plays = plays_frame(spark, [("g1", f"p{i}", i, 0, 0, "1:00", 1, 60) for i in range(7)])
    preds = spark.createDataFrame(
        [("g1", f"p{i}", m, 0.5, T0) for i in range(5) for m in ("m1", "m2")]
        + [("g1", "p0", "m1", 0.5, T0)], PREDICTIONS)
    row = r.warehouse_overview(games, plays, preds).first()
    assert (row["games"], row["plays"], row["predictions"]) == (2, 12, 10)
    assert r.warehouse_overview(games, plays, preds, distinct_plays=True).first()["plays"] == 7


def test_game_stats_leads_not_floored(spark):
    # home leads throughout: the largest away lead is home's smallest lead
    rows = [("g1", "a", 1, 2, 0, "11:00", 1, 2820), ("g1", "b", 2, 5, 0, "10:00", 1, 2760)]
    log = plays_frame(spark, rows).withColumn("home_win_probability", F.lit(None).cast("double"))
    s = g.game_stats(log).first()
    assert (s["largest_home_lead"], s["largest_away_lead"]) == (5, 2)
    assert s["opening_home_win_probability"] is None and s["scored_plays"] == 0
    assert s["winner"] == "Home"


def test_tie_is_an_away_win(spark):
    rows = [("g1", "a", 1, 3, 3, "0:00", 4, 0)]
    log = plays_frame(spark, rows).withColumn("home_win_probability", F.lit(0.5))
    assert g.game_stats(log).first()["winner"] == "Away"


def test_label_from_scored_uses_the_report_final(spark):
    # the last play has a sub-minute clock: not eligible, but it has both scores
    rows = [("g1", "a", 1, 2, 0, "1:00", 4, 60), ("g1", "b", 2, 2, 3, "0:05.1", 4, None)]
    plays = plays_frame(spark, rows)
    assert fe.training_frame(plays).first()["home_win"] == 1
    assert fe.training_frame(plays, label_from="scored").first()["home_win"] == 0
    with pytest.raises(ValueError):
        fe.training_frame(plays, label_from="other")
