"""Walk-forward test of the win model: each season is predicted by a model that has seen
earlier seasons only."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators import evaluation as ev
from courtline.operators import features as fe
from courtline.operators import model as mo
from courtline.session import checkpoint_root
from courtline.sources.tables import Tables

#: A season runs from August to July and is named by the year it ends in.
FIRST_MONTH = 8
METRICS = ["brier_score", "log_loss", "roc_auc", "calibration_accuracy"]


def season_of(game_date: Column) -> Column:
    return F.year(game_date) + F.when(F.month(game_date) >= FIRST_MONTH, 1).otherwise(0)


def game_seasons(games: DataFrame) -> DataFrame:
    """The season of each dated game."""
    return games.where(F.col("game_date").isNotNull()).select(
        "game_id", season_of(F.col("game_date")).cast("int").alias("season"))


def _season_sizes(frame: DataFrame) -> list[dict]:
    """Games, rows and home wins of each season, oldest first: one row a season."""
    games = frame.groupBy("season", "game_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("home_win").alias("wins"), F.max("home_win").alias("label"))
    sizes = games.groupBy("season").agg(F.count(F.lit(1)).alias("games"), F.sum("rows").alias("rows"),
                                        F.sum("wins").alias("wins"), F.sum("label").alias("won_games"))
    return [r.asDict() for r in sizes.orderBy("season").collect()]


def backtest(frame: DataFrame, min_games: int = 20, parallelism: int = 4, **model_params) -> DataFrame:
    """One row for each season of ``frame`` (a training frame with ``season``) but the
    first: sizes of both sides, the metrics of a model fitted on exactly the earlier
    seasons' rows, and the Brier score of always predicting those rows' share of home wins.

    The metrics are NULL when fewer than ``min_games`` games came before or all of them
    ended alike. Up to ``parallelism`` models are fitted at the same time.
    """
    spark = frame.sparkSession
    checkpoint_root(spark)
    frame = frame.checkpoint()
    sizes, tests = _season_sizes(frame), []
    for i, season in enumerate(sizes[1:], 1):
        before = {k: sum(s[k] for s in sizes[:i]) for k in ("games", "rows", "wins", "won_games")}
        share, won = before["wins"] / before["rows"], season["wins"] / season["rows"]
        tests.append({
            "season": season["season"], "train_games": before["games"], "test_games": season["games"],
            "train_rows": before["rows"], "test_rows": season["rows"],
            "baseline_brier": won * (1 - share) ** 2 + (1 - won) * share ** 2,
            "fitted": before["games"] >= min_games and 0 < before["won_games"] < before["games"]})

    def predicted(season: int) -> DataFrame:
        model = mo.fit(frame.where(F.col("season") < season), **model_params)
        return mo.home_win_probability(model, frame.where(F.col("season") == season)).select(
            "season", F.col("home_win_probability").alias("p"), F.col("home_win").alias("y"))

    table = spark.createDataFrame(
        [tuple(t.values()) for t in tests],
        "season int, train_games int, test_games int, train_rows long, test_rows long, "
        "baseline_brier double, fitted boolean").drop("fitted")
    wanted = [t["season"] for t in tests if t["fitted"]]
    if not wanted:
        return table.select("*", *[F.lit(None).cast("double").alias(m) for m in METRICS])
    with ThreadPoolExecutor(parallelism) as pool:
        rows = reduce(DataFrame.unionByName, pool.map(inheritable_thread_target(spark)(predicted), wanted))
    rows = rows.checkpoint()
    for metric in (ev.brier_score(rows, "season"), ev.log_loss(rows, "season"), ev.roc_auc(rows, "season"),
                   ev.calibration_accuracy(ev.calibration_bins(rows, group="season"), "season")):
        table = table.join(metric.select("season", metric.columns[-1]), "season", "left")
    return table


def backtest_seasons(spark: SparkSession, base_dir: str, **model_params) -> DataFrame:
    """:func:`backtest` of all stored plays of dated games."""
    tb = Tables(spark, base_dir)
    return backtest(fe.training_frame(tb.plays).join(game_seasons(tb.games), "game_id"), **model_params)
