"""Intervals, corrected probabilities and kept daily counts against plain versions."""

import datetime as dt
import random

import numpy as np

from courtline.operators.daily_counts import daily_distinct_counts, update_daily_summaries
from courtline.operators.reliability import calibration_curve, metric_intervals, recalibrate
from courtline.plans import modeling as M
from courtline.plans import reports as R
from courtline.schemas import PREDICTIONS
from tests.compare import duck, rows_of_spark

ROWS = "model_path string, game_id string, play_id string, p double, y int"


def _made_rows(seed, games, plays=20, model="m"):
    """Made-up games whose plays share an outcome that follows the probability."""
    draw, rows = random.Random(seed), []
    for g in range(games):
        strength = draw.random()
        won = int(draw.random() < strength)
        rows += [(model, f"g{g}", str(i), min(0.99, max(0.01, strength + draw.uniform(-0.2, 0.2))), won)
                 for i in range(plays)]
    return rows


def test_intervals_agree_with_a_plain_bootstrap(spark):
    rows = _made_rows(1, 60)
    found = {r.metric: r for r in metric_intervals(spark.createDataFrame(rows, ROWS)).collect()}
    assert set(found) == {"brier_score", "log_loss", "roc_auc", "calibration_accuracy"}
    game = np.array([int(r[1][1:]) for r in rows])
    p, y = np.array([r[3] for r in rows]), np.array([r[4] for r in rows])
    bins = np.ceil(p * 10).astype(int)
    over = (p[:, None] > p[None, :]) + 0.5 * (p[:, None] == p[None, :])

    def metrics(k):
        w = k[game]
        gaps = sum(abs((w * (p - y))[bins == b].sum()) for b in set(bins))
        pos, neg = w * y, w * (1 - y)
        return (np.average((p - y) ** 2, weights=w),
                np.average(-np.log(np.where(y == 1, p, 1 - p)), weights=w),
                pos @ over @ neg / (pos.sum() * neg.sum()), 1 - gaps / w.sum())

    value = metrics(np.ones(60))
    draws = np.array([metrics(k) for k in np.random.default_rng(0).poisson(1, (3000, 60))])
    for i, name in enumerate(("brier_score", "log_loss", "roc_auc", "calibration_accuracy")):
        low, high = np.quantile(draws[:, i], (0.025, 0.975))
        row = found[name]
        assert row.games == 60 and abs(row.value - value[i]) < 1e-9
        assert abs(row.lower - low) < 0.2 * (high - low) and abs(row.upper - high) < 0.2 * (high - low)


def test_few_games_or_one_outcome_have_no_interval(spark):
    rows = _made_rows(2, 7) + [("w", f"g{g}", "1", 0.5, 1) for g in range(9)]
    found = {(r.model_path, r.metric): r for r in metric_intervals(spark.createDataFrame(rows, ROWS)).collect()}
    assert all(r.lower is None and r.upper is None for (m, _), r in found.items() if m == "m")
    assert found["w", "roc_auc"].value is None and found["w", "roc_auc"].lower is None
    assert found["w", "brier_score"].lower == found["w", "brier_score"].upper == 0.25
    assert metric_intervals(spark.createDataFrame([], ROWS)).count() == 0


def test_interval_values_are_the_stored_metrics(spark, mid_dir):
    rows = M.metric_intervals(spark, mid_dir).collect()
    assert all(0 <= r.lower <= r.upper <= 1 for r in rows if r.metric == "roc_auc" and r.lower is not None)
    found = {(r.model_path, r.metric): r.value for r in rows}
    for job in (M.brier_score, M.log_loss, M.roc_auc, M.calibration_accuracy):
        frame = job(spark, mid_dir)
        for r in frame.collect():
            got = found[r.model_path, frame.columns[-1]]
            assert (got is None) == (r[-1] is None) and (got is None or abs(got - r[-1]) < 1e-9)


def _plain_curve(points):
    """Best rising fit at each distinct p: the greatest of the least means around it."""
    xs = sorted({p for p, _ in points})
    n = [sum(q == x for q, _ in points) for x in xs]
    y = [sum(v for q, v in points if q == x) for x in xs]
    return xs, [max(min(sum(y[a:b + 1]) / sum(n[a:b + 1]) for b in range(i, len(xs)))
                    for a in range(i + 1)) for i in range(len(xs))]


def test_recalibration_is_the_best_rising_curve(spark):
    draw = random.Random(3)
    points = {m: [(round(draw.random(), 2), draw.randint(0, 1)) for _ in range(70)] for m in "ab"}
    points["c"] = [(0.2, 0), (0.4, 1), (0.6, 0)]
    fitting = spark.createDataFrame([(m, "g", str(i), p, y) for m, ps in points.items()
                                     for i, (p, y) in enumerate(ps)], ROWS)
    asked = [0.0, 0.3, 0.35, 1.0] + [draw.random() for _ in range(60)] + [i / 100 for i in range(101)]
    store = spark.createDataFrame([("g", str(i), m, p) for m in "abcd" for i, p in enumerate(asked)],
                                  "game_id string, play_id string, model_path string, home_win_probability double")
    found = recalibrate(store, fitting).collect()
    assert len(found) == 4 * len(asked)
    for m in "abc":
        xs, fs = _plain_curve(points[m])
        rows = sorted((r.home_win_probability, r.recalibrated_probability) for r in found if r.model_path == m)
        assert np.allclose([f for _, f in rows], np.interp([p for p, _ in rows], xs, fs), atol=1e-12)
        assert all(a[1] <= b[1] for a, b in zip(rows, rows[1:]))
    assert all(r.recalibrated_probability is None for r in found if r.model_path == "d")
    assert calibration_curve(fitting.where("false")).count() == 0


def test_recalibration_keeps_every_prediction(spark, mid_dir):
    found = M.recalibrated_probabilities(spark, mid_dir).drop("recalibrated_probability", "is_test")
    assert rows_of_spark(found) == rows_of_spark(R.current_predictions(spark, mid_dir).drop("scored_at").select(
        *found.columns))


def test_daily_counts_are_close_to_exact(spark, mid_dir):
    exact = duck(mid_dir).execute("""
        WITH d AS (SELECT scored_at::DATE AS day, (game_id, play_id) AS play FROM predictions),
        f AS (SELECT play, min(day) AS day FROM d GROUP BY ALL)
        SELECT day, count(*), count(DISTINCT play),
               (SELECT count(*) FROM f WHERE f.day <= d.day) FROM d GROUP BY day ORDER BY day""").fetchall()
    found = R.daily_distinct_counts(spark, mid_dir).orderBy("day").collect()
    assert [(r.day, r.predictions) for r in found] == [e[:2] for e in exact]
    for r, e in zip(found, exact):
        assert abs(r.scored_plays - e[2]) <= 0.05 * e[2] and abs(r.scored_plays_to_date - e[3]) <= 0.05 * e[3]


def test_later_runs_count_new_days_only(spark, tmp_path):
    def scored(*rows):
        return spark.createDataFrame([("g", play, "m", 0.5, dt.datetime(2025, 1, day, 23, 59))
                                      for play, day in rows], PREDICTIONS)

    path = str(tmp_path / "days")
    update_daily_summaries(scored(("a", 1), ("a", 1), ("b", 2)), path)
    first = rows_of_spark(daily_distinct_counts(spark, path))
    # rows of days already kept are not read again, whatever they say now
    update_daily_summaries(scored(("x", 1), ("y", 2), ("a", 3), ("c", 3)), path)
    update_daily_summaries(scored(("x", 1)), path)
    rows = rows_of_spark(daily_distinct_counts(spark, path))
    assert rows[:2] == first and rows == [
        (dt.date(2025, 1, 1), 2, 1.0, 1.0), (dt.date(2025, 1, 2), 1, 1.0, 2.0), (dt.date(2025, 1, 3), 2, 2.0, 3.0)]
