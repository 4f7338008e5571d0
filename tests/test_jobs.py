"""End-to-end jobs: training, scoring, ingest, streams, snapshot files, fetching."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from courtline.functions.features import FEATURES
from courtline.operators import features as fe
from courtline.operators.artifacts import training_artifacts, written_artifacts
from courtline.plans import ingest, snapshot
from courtline.plans import training as tr
from courtline.session import scratch_path
from courtline.sources import feed
from courtline.sources.fetch import feed_worklist, fetch_documents
from courtline.sources.tables import Tables, read_table
from courtline.sources.warehouse import Warehouse
from courtline.streaming.scoring import score_stream

TREES = 10  # a short fit keeps the suite fast; the job's default is the full 250


@pytest.fixture(scope="module")
def trained(spark, mid_dir):
    root = scratch_path(spark, "model-test")
    wh = Warehouse(spark, f"{root}/warehouse")
    result = tr.train_win_model(spark, Tables(spark, mid_dir).plays, f"{root}/model",
                                artifact_dir=f"{root}/artifacts", warehouse=wh, trees=TREES)
    return {"root": root, "path": f"{root}/model", "wh": wh, "result": result.first()}


def test_training_sizes_match_split(spark, mid_dir, trained):
    frame = fe.training_frame(Tables(spark, mid_dir).plays)
    sizes = {r["side"]: r for r in fe.split_sizes(frame, fe.split_games(fe.game_outcomes(frame)))
             .collect()}
    res = trained["result"]
    assert (res["train_rows"], res["test_rows"]) == (sizes["train"]["rows"], sizes["test"]["rows"])
    assert (res["train_games"], res["test_games"]) == (sizes["train"]["games"],
                                                       sizes["test"]["games"])


def test_written_artifacts_hold_the_reported_figures(spark, trained):
    files = written_artifacts(spark, f"{trained['root']}/artifacts", "run")
    found = {(r["item"], r["measure"]): r["value"] for r in training_artifacts(files).collect()}
    for name in ("brier_score", "log_loss", "roc_auc", "train_rows"):
        assert found["", name] == pytest.approx(trained["result"][name])
    assert abs(sum(found[f, "importance"] for f in FEATURES) - 1) < 1e-6


def test_held_out_brier_beats_constant(spark, mid_dir, trained):
    frame = fe.training_frame(Tables(spark, mid_dir).plays)
    split = fe.split_games(fe.game_outcomes(frame))
    train = frame.join(split.where("NOT is_test"), "game_id")
    test = frame.join(split.where("is_test"), "game_id")
    rate = train.agg(F.avg("home_win")).first()[0]
    constant = test.agg(F.avg(F.pow(F.lit(rate) - F.col("home_win"), 2))).first()[0]
    assert trained["result"]["brier_score"] < constant
    assert 0 <= trained["result"]["calibration_accuracy"] <= 1


def test_artifacts_and_run_row(spark, trained):
    root = trained["root"]
    text = spark.read.text(f"{root}/artifacts/training_metrics").first()["value"]
    metrics = json.loads(text)
    assert tr.load_metrics(spark, f"{root}/artifacts").first()["features"] == FEATURES
    assert metrics["features"] == FEATURES
    bins = spark.read.option("header", True).csv(f"{root}/artifacts/calibration_bins")
    assert bins.agg(F.sum(F.col("samples").cast("long"))).first()[0] == metrics["test_rows"]
    imp = spark.read.option("header", True).csv(f"{root}/artifacts/feature_importance")
    assert sorted(r["feature"] for r in imp.collect()) == sorted(FEATURES)
    runs = trained["wh"].read("training_runs").collect()
    assert len(runs) == 1 and runs[0]["model_path"] == trained["path"]
    assert json.loads(runs[0]["metrics_json"])["roc_auc"] == runs[0]["roc_auc"]


def test_guard_fails_before_fitting(spark, small_dir):
    root = scratch_path(spark, "model-guard")
    with pytest.raises(tr.TrainingCheckFailed):
        tr.train_win_model(spark, Tables(spark, small_dir).plays, f"{root}/model", trees=TREES)
    assert not os.path.exists(f"{root}/model")


def test_score_states_and_stream_agree(spark, mid_dir, trained):
    root = scratch_path(spark, "states")
    batch = tr.score_states(spark, read_table(spark, mid_dir, "game_states"), trained["path"],
                            f"{root}/rejected_batch")
    landing = f"{root}/landing"
    states = read_table(spark, mid_dir, "game_states")
    halves = [states.where(F.col("request_id") % 2 == i) for i in (0, 1)]
    for part in halves:
        part.write.mode("append").parquet(landing)
        q1, q2 = score_stream(spark, landing, trained["path"], f"{root}/out", f"{root}/rejected",
                              f"{root}/ckpt", max_files_per_trigger=1)
        q1.awaitTermination()
        q2.awaitTermination()
    streamed = spark.read.parquet(f"{root}/out")
    assert streamed.count() == streamed.select("request_id").distinct().count()
    a = {r["request_id"]: r["home_win_probability"] for r in batch.collect()}
    b = {r["request_id"]: r["home_win_probability"] for r in streamed.collect()}
    assert a == b
    rejected = spark.read.parquet(f"{root}/rejected").count()
    assert rejected == fe.validate_states(states).where("NOT valid").count()


def test_snapshot_round_trip(spark, mid_dir):
    root = scratch_path(spark, "snap")
    written = snapshot.export_snapshot(spark, mid_dir, root)
    games, plays = snapshot.read_snapshot(spark, root)
    from courtline.operators.predictions import play_log
    tb = Tables(spark, mid_dir)
    expected = play_log(tb.plays, tb.predictions, extra_columns=["seconds_remaining"]).select(
        *plays.columns)
    assert sorted(plays.collect()) == sorted(expected.collect()) == sorted(written.collect())
    g = {r["game_id"]: r for r in games.collect()}
    for r in tb.games.collect():
        assert g[r["game_id"]]["game_date"] == r["game_date"]
        assert g[r["game_id"]]["short_name"] == r["short_name"]


def test_snapshot_faults_become_null(spark):
    root = scratch_path(spark, "snap-faults")
    # made-up snapshot lines with broken numbers and dates
    from courtline.sources.snapshot import PLAY_FILE_COLUMNS
    spark.createDataFrame(
        [("g1", "1", "2.5", "12:00", "2880", "98.0", "x", None, "0.5", "Jump Shot", "soon-ish")],
        ", ".join(f"{c} string" for c in PLAY_FILE_COLUMNS)).write.option(
        "header", True).csv(f"{root}/plays_with_predictions.csv")
    spark.createDataFrame([("g1", "soon", "A @ B", None, "B", "A")],
                          "game_id string, game_date string, short_name string, status string, "
                          "home_team_abbrev string, away_team_abbrev string").write.option(
        "header", True).csv(f"{root}/games.csv")
    games, plays = snapshot.read_snapshot(spark, root)
    p = plays.first()
    assert (p["sequence_number"], p["period"], p["home_score"], p["away_score"],
            p["score_margin"], p["home_win_probability"]) == (1, None, 98, None, None, 0.5)
    assert p["text"] == "soon-ish" and p["seconds_remaining"] == 2880
    assert games.first()["game_date"] is None and games.first()["month"] is None


def test_fetch_retries_then_lands_errors(spark):
    def flaky(url, params, timeout):
        key = next(iter(params.values()))
        if key == "bad":
            return 500, ""
        return 200, json.dumps({"url": url, "key": key})
    work = feed_worklist(spark.createDataFrame([(dt.date(2025, 11, 5),)], "game_day date"),
                         spark.createDataFrame([("401",), ("bad",)], "event_id string"))
    got = {r["key"]: r for r in fetch_documents(work, "https://feed.invalid", flaky, retries=2,
                                                retry_delay=0.0).collect()}
    assert json.loads(got["20251105"]["payload"])["url"].endswith("/scoreboard")
    assert got["401"]["attempts"] == 1 and got["401"]["error"] is None
    assert got["bad"]["payload"] is None and got["bad"]["attempts"] == 3
    assert got["bad"]["error"] == "HTTPError: 500"
