"""Season by season tests and refreshed predictions; all games are made up."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from courtline.functions.features import FEATURES
from courtline.operators.sql import reference_sql
from courtline.plans import reports, training
from courtline.plans.backtest import backtest, season_of
from courtline.session import scratch_path
from courtline.sources.warehouse import Warehouse
from tests.compare import assert_same

SMALL = {"trees": 4, "max_depth": 2}


def frame(spark, games, flipped=()):
    """Rows of (season, game): the side that is ahead mostly wins."""
    draw, rows = random.Random(8), []
    for season, count in games.items():
        for i in range(count):
            win = draw.random() < 0.5
            for play in range(8):
                margin = draw.randint(-3, 12) * (1 if win else -1)
                rows.append((season, f"{season}-{i}", f"p{play}", int(win != (season in flipped)),
                             *[float(margin) if "margin" in f else 1.0 for f in FEATURES]))
    return spark.createDataFrame(rows, "season int, game_id string, play_id string, home_win int, "
                                 + ", ".join(f"{f} double" for f in FEATURES))


def test_no_later_season_reaches_a_model(spark):
    games = {2021: 12, 2022: 30, 2024: 30, 2025: 25}
    rows = [r.asDict() for r in backtest(frame(spark, games), **SMALL).orderBy("season").collect()]
    assert [(r["season"], r["train_games"], r["test_games"], r["test_rows"]) for r in rows] == [
        (2022, 12, 30, 240), (2024, 42, 30, 240), (2025, 72, 25, 200)]
    assert rows[0]["brier_score"] is None and rows[0]["baseline_brier"] > 0.2
    assert all(r["brier_score"] < r["baseline_brier"] and r["roc_auc"] > 0.8 for r in rows[1:])
    changed = backtest(frame(spark, games, flipped=[2025]), **SMALL).orderBy("season").collect()
    assert [r.asDict() for r in changed[:2]] == rows[:2]
    assert changed[2]["brier_score"] > rows[2]["brier_score"]


def test_seasons_turn_in_august(spark):
    days = [dt.datetime(2025, 7, 31, 23), dt.datetime(2025, 8, 1), dt.datetime(2026, 1, 1), None]
    found = spark.createDataFrame([(d,) for d in days], "d timestamp").select(season_of(F.col("d"))).collect()
    assert [r[0] for r in found][:3] == [2025, 2026, 2026]


def test_one_season_has_nothing_before_it(spark):
    assert backtest(frame(spark, {2021: 3})).collect() == []


def test_refresh_scores_only_what_is_due(spark, mid_dir):
    plays = spark.read.parquet(f"{mid_dir}/plays.parquet")
    path = scratch_path(spark, "small-model")
    training.train_win_model(spark, plays, path, **SMALL)
    wh = Warehouse(spark, scratch_path(spark, "refresh"))
    wh.ensure_tables(("predictions",))
    early, late = dt.datetime(2020, 1, 1), dt.datetime(2100, 1, 1)
    keys = [r[:2] for r in training.score_plays(spark, plays, path).orderBy("game_id", "play_id").collect()]
    wh.append("predictions", spark.createDataFrame(
        [(*keys[0], path, 0.5, early), (*keys[1], path, 0.5, late), (*keys[2], "other", 0.5, early)],
        wh.read("predictions").schema))
    rows = training.refresh_predictions(spark, plays, wh.read("predictions"), path, warehouse=wh).collect()
    found = {(r["game_id"], r["play_id"]): (r["reason"], r["previous_probability"]) for r in rows}
    assert len(rows) == len(found) == len(keys) - 1
    assert found[keys[0]] == ("stale", 0.5) and keys[1] not in found and found[keys[2]] == ("missing", None)
    stored = {tuple(r)[:3]: r["home_win_probability"] for r in wh.read("predictions").collect()}
    assert len(stored) == len(keys) + 1 and stored[*keys[1], path] == stored[*keys[2], "other"] == 0.5
    with pytest.raises(Exception, match="does not exist|not exist"):
        training.refresh_predictions(spark, plays, wh.read("predictions"), path + "-missing")
    again = training.refresh_predictions(spark, plays, wh.read("predictions"), path, warehouse=wh)
    assert {r["reason"] for r in again.collect()} <= {"stale"}  # only plays stored after this run


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_box_scores_match_reference_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(reports.player_box_scores(spark, base), base, reference_sql("player_box_scores"))


def test_box_score_texts(spark):
    texts = ["Kai Bardun makes 24-foot three point jumper (Ivo Venmor assists)", " makes x ( assists)",
             "A makes B makes free throw 1 of 2", "A makes dunk assists)", "A misses (B assists)", None]
    rows = [("g", None, t, '{"scoreValue":3}' if i == 0 else '{"scoreValue":1.5}') for i, t in enumerate(texts)]
    found = reports.pl.player_box_scores(spark.createDataFrame(
        rows, "game_id string, team_id string, text string, raw_json string")).collect()
    assert {tuple(r)[2:] for r in found} == {("Kai Bardun", 3, 1, 0), ("Ivo Venmor", 0, 0, 1), ("A", 0, 2, 0)}
