"""How far stored probabilities can be trusted: intervals of the quality metrics, the
difference between two models, and probabilities corrected by what really happened.

All plays of a game share one outcome, so a game, not a play, is the independent unit.
Inputs are evaluation rows ``(model_path, game_id, play_id, p, y)`` as made by
:func:`courtline.operators.evaluation.evaluation_rows`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.operators.evaluation import (DEFAULT_BINS, LOG_LOSS_EPS, log_loss_term, probability_bin,
                                            roc_auc)
from courtline.operators.ranking import pinned
from courtline.session import checkpoint_root

#: Random reweightings behind an interval, and the fewest games that get one.
DRAWS, MIN_GAMES = 1000, 8
#: Steps of probability that the AUC of a reweighting tells apart.
SCORE_STEPS = 100
LIMITS = (0.025, 0.975)
#: Equal steps of probability by which stored rows find their piece of a curve.
CURVE_CELLS = 1024


def _poisson_weight(seed: int, game: Column, draw: Column) -> Column:
    """A Poisson(1) number fixed by seed, game and draw: how many of the distribution's
    cumulative shares lie at or below a hashed uniform number."""
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), game, draw), 11) / F.lit(2.0 ** 53)
    shares, total = [], 0.0
    for k in range(12):
        total += math.exp(-1) / math.factorial(k)
        shares.append(total)
    return sum(((uniform >= F.lit(s)).cast("int") for s in shares), F.lit(0))


def _metrics_by_draw(rows: DataFrame, draws: int, seed: int, bins: int) -> DataFrame:
    """The four metrics of each model for each draw; draw 0 counts every game once.

    Rows are first summed by game and step of probability, so a draw weighs at most
    about ``SCORE_STEPS`` sums a game, and tasks pass on sums over games only.
    """
    sums = ["n", "p", "y", "squares", "losses"]
    cells = rows.groupBy("model_path", "game_id", probability_bin(F.col("p"), bins).alias("bin"),
                         probability_bin(F.col("p"), SCORE_STEPS).alias("step")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("p").alias("p"), F.sum("y").alias("y"),
        F.sum(F.pow(F.col("p") - F.col("y"), 2)).alias("squares"),
        F.sum(log_loss_term(LOG_LOSS_EPS)).alias("losses"))
    games = cells.groupBy("model_path", "game_id").agg(
        F.collect_list(F.struct("bin", "step", *sums)).alias("cells"))
    weight = F.when(F.col("draw") == 0, 1).otherwise(
        _poisson_weight(seed, F.col("game_id"), F.col("draw")))
    drawn = (games.withColumn("draw", F.explode(F.sequence(F.lit(0), F.lit(draws))))
             .withColumn("k", weight).where("k > 0")
             .select("model_path", "draw", "k", F.inline("cells"))
             .groupBy("model_path", "draw", "bin", "step")
             .agg(*[F.sum(F.col("k") * F.col(c)).alias(c) for c in sums]))
    lower = Window.partitionBy("model_path", "draw").orderBy("bin", "step").rowsBetween(
        Window.unboundedPreceding, -1)
    losses = (F.col("n") - F.col("y")).cast("double")
    won = drawn.withColumn("below", F.coalesce(F.sum(losses).over(lower), F.lit(0.0))).withColumn(
        "wins", F.col("y") * (F.col("below") + losses / 2))
    by_bin = won.groupBy("model_path", "draw", "bin").agg(*[F.sum(c).alias(c) for c in [*sums, "wins"]])
    n, y = F.sum("n"), F.sum("y").cast("double")
    return by_bin.groupBy("model_path", "draw").agg(
        (F.sum("squares") / n).alias("brier_score"), (F.sum("losses") / n).alias("log_loss"),
        F.when((y > 0) & (y < n), F.sum("wins") / F.nullif(y * (n - y), F.lit(0.0))).alias("roc_auc"),
        (1 - F.sum(F.abs(F.col("p") - F.col("y"))) / n).alias("calibration_accuracy"))


def metric_intervals(rows: DataFrame, seed: int = 42, draws: int = DRAWS,
                     bins: int = DEFAULT_BINS) -> DataFrame:
    """Each model's metrics with the range that they could as well have had.

    A bootstrap by whole games: in every draw each game counts k times, with k from a
    Poisson distribution of mean 1. ``lower`` and ``upper`` are the 2.5% and 97.5%
    quantiles over the draws, NULL with fewer than ``MIN_GAMES`` games or without a value.
    The same seed gives the same rows, however the input is partitioned.

    Draws see the AUC in steps of probability; what that shifts is known from all rows
    and taken off the limits.
    """
    checkpoint_root(rows.sparkSession)
    rows = rows.checkpoint()  # joined once for the draws, the exact AUC and the games
    metrics = ["brier_score", "log_loss", "roc_auc", "calibration_accuracy"]
    named = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("x")) for m in metrics])
    found = (_metrics_by_draw(rows, draws, seed, bins).select("model_path", "draw", F.inline(named))
             .groupBy("model_path", "metric").agg(
                 F.max(F.when(F.col("draw") == 0, F.col("x"))).alias("drawn"),
                 F.percentile(F.when(F.col("draw") > 0, F.col("x")),
                              F.array(*map(F.lit, LIMITS))).alias("limits")))
    games = rows.groupBy("model_path", "game_id").agg(F.lit(1)).groupBy("model_path").agg(
        F.count(F.lit(1)).alias("games"))
    exact = roc_auc(rows).select("model_path", F.lit("roc_auc").alias("metric"),
                                 F.col("roc_auc").alias("exact"))
    value = F.coalesce("exact", "drawn")
    known = (F.col("games") >= MIN_GAMES) & value.isNotNull()
    limits = {name: F.col("limits")[i] + value - F.col("drawn") for i, name in enumerate(("lower", "upper"))}
    return found.join(games, "model_path").join(exact, ["model_path", "metric"], "left").select(
        "model_path", "metric", "games", value.alias("value"),
        *[F.when(known, F.when(F.col("metric") == "roc_auc", F.least(F.greatest(limit, F.lit(0.0)), F.lit(1.0)))
                 .otherwise(limit)).alias(name) for name, limit in limits.items()])


def compare_models(rows: DataFrame) -> DataFrame:
    """Each pair of models on the plays that both have scored: their Brier scores, the
    difference (negative: ``model_a`` is better) and its standard error by whole games,
    NULL for a single game. Pairs without such plays give no row.

    A play's models are few and meet in one row; their pairs are summed by game before
    anything is shuffled again.
    """
    square = F.pow(F.col("p") - F.col("y"), 2)
    scored = rows.groupBy("game_id", "play_id").agg(
        F.sort_array(F.collect_list(F.struct("model_path", square.alias("e")))).alias("s"))
    pairs = F.flatten(F.transform("s", lambda a, i: F.transform(
        F.slice("s", i + 2, F.size("s")),
        lambda b: F.struct(a.model_path.alias("model_a"), b.model_path.alias("model_b"),
                           a.e.alias("e_a"), b.e.alias("e_b")))))
    pair = ["model_a", "model_b"]
    games = pinned(scored.where(F.size("s") > 1).select("game_id", F.inline(pairs))
                   .groupBy("game_id", *pair).agg(
                       F.count(F.lit(1)).alias("n"), F.sum("e_a").alias("e_a"), F.sum("e_b").alias("e_b")))
    n = F.sum("n")
    totals = games.groupBy(*pair).agg(
        n.alias("shared_plays"), F.count(F.lit(1)).alias("shared_games"),
        (F.sum("e_a") / n).alias("brier_a"), (F.sum("e_b") / n).alias("brier_b")).withColumn(
        "brier_difference", F.col("brier_a") - F.col("brier_b"))
    off = F.col("e_a") - F.col("e_b") - F.col("n") * F.col("brier_difference")
    spread = games.join(totals.select(*pair, "brier_difference"), pair).groupBy(*pair).agg(
        F.sum(off * off).alias("spread"))
    g = F.col("shared_games")
    error = F.when(g > 1, F.sqrt(g / F.nullif(g - 1, F.lit(0)) * F.col("spread")) / F.col("shared_plays"))
    return totals.join(spread, pair).select(*totals.columns, error.alias("difference_error"))


_BLOCKS = "model_path string, low double, high double, n long, y long"


def _pool(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge neighbouring blocks while the earlier one's share of wins is not smaller.

    Rows come ordered by model and probability. Only finished blocks are held: n rows with
    outcomes 0 and 1 can have no more than about n^(2/3) rising shares.
    """
    blocks: list[list] = []
    for batch in batches:
        for model, low, high, n, y in zip(*(batch[c].tolist() for c in batch.columns)):
            while blocks and blocks[-1][0] == model and blocks[-1][4] * n >= y * blocks[-1][3]:
                _, low, _, n_before, y_before = blocks.pop()
                n, y = n + n_before, y + y_before
            blocks.append([model, low, high, n, y])
    yield pd.DataFrame(blocks, columns=["model_path", "low", "high", "n", "y"])


def calibration_curve(rows: DataFrame) -> DataFrame:
    """Each model's rising step curve with the least squared error against the outcomes
    (isotonic regression): ``share`` holds from probability ``low`` to ``high``.

    Ranges of probability are pooled side by side; what is left of them is pooled again
    by model, which gives the same curve as one pass over all rows.
    """
    points = rows.groupBy("model_path", "p").agg(
        F.count(F.lit(1)).alias("n"), F.sum("y").cast("long").alias("y")).select(
        "model_path", F.col("p").alias("low"), F.col("p").alias("high"), "n", "y")
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pooled = (points.repartitionByRange(parts, "model_path", "low")
              .sortWithinPartitions("model_path", "low").mapInPandas(_pool, _BLOCKS))
    whole = (pooled.repartition("model_path").sortWithinPartitions("model_path", "low")
             .mapInPandas(_pool, _BLOCKS))
    return whole.select("model_path", "low", "high", (F.col("y") / F.col("n")).alias("share"))


def _cell(p: Column) -> Column:
    return F.least(F.greatest(F.floor(p * CURVE_CELLS), F.lit(0)), F.lit(CURVE_CELLS - 1)).cast("int")


def recalibrate(store: DataFrame, fitting: DataFrame) -> DataFrame:
    """``store`` (current predictions) with ``recalibrated_probability``, read from the
    curve of the ``fitting`` rows: straight lines between neighbouring steps, the end
    values outside. NULL for models without fitting rows.

    Curve pieces are listed under each small step of probability that they touch, so a row
    meets only the pieces of its own step.
    """
    curve = pinned(calibration_curve(fitting))
    steps = Window.partitionBy("model_path").orderBy("low")
    # a piece runs from one block's start to the next one's, flat as far as the block's end
    pieces = curve.select(
        "model_path", "high", "share",
        F.when(F.row_number().over(steps) > 1, F.col("low")).alias("start"),
        F.lead("low").over(steps).alias("end"), F.lead("share").over(steps).alias("next_share"))
    touched = F.sequence(_cell(F.coalesce("start", F.lit(0.0))), _cell(F.coalesce("end", F.lit(1.0))))
    pieces = pieces.withColumn("cell", F.explode(touched))
    p = F.col("home_win_probability")
    s, c = store.withColumn("cell", _cell(p)).alias("s"), pieces.alias("c")
    on = ((F.col("s.model_path") == F.col("c.model_path")) & (F.col("s.cell") == F.col("c.cell"))
          & (F.col("start").isNull() | (p >= F.col("start"))) & (F.col("end").isNull() | (p < F.col("end"))))
    rise = (F.col("next_share") - F.col("share")) * ((p - F.col("high")) / (F.col("end") - F.col("high")))
    value = F.when(F.col("end").isNull() | (p <= F.col("high")), F.col("share")).otherwise(
        F.least(F.col("share") + rise, F.col("next_share")))
    return s.join(c, on, "left").select(*[F.col(f"s.{n}") for n in store.columns],
                                        value.alias("recalibrated_probability"))
