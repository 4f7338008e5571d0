"""Probability quality per model: calibration bins, Brier score, log loss and
ROC AUC (exact, and a cheap binned approximation).

All metrics are plain aggregates over evaluation rows ``(group, p, y)`` except
the exact AUC, which needs each score's count of lower-scored negatives: scores
are first reduced to distinct values, then a range-partitioned prefix sum gives
the counts without sorting a whole model's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.features import FEATURES
from courtline.operators.predictions import current_predictions
from courtline.operators.ranking import prefix_sum
from courtline.session import checkpoint_root

#: Probability clipping for the log loss (double machine epsilon).
LOG_LOSS_EPS = 2.220446049250313e-16
DEFAULT_BINS = 10
#: Upper bound on distinct thresholds of the binned AUC.
AUC_THRESHOLDS = 1000


def evaluation_rows(predictions: DataFrame, frame: DataFrame) -> DataFrame:
    """Stored probabilities of labelled plays: (model_path, game_id, play_id, p, y)."""
    store = current_predictions(predictions)
    return store.join(frame.select("game_id", "play_id", "home_win"), ["game_id", "play_id"]) \
        .select("model_path", "game_id", "play_id", F.col("home_win_probability").alias("p"),
                F.col("home_win").alias("y"))


def probability_bin(p: Column, bins: int = DEFAULT_BINS) -> Column:
    """Number of inner edges ``i * (1 / bins)`` strictly below ``p``.

    Bins are right-closed and the first includes 0. The first guess
    ``floor(p * bins)`` can be one off because edges are rounded doubles
    (the third edge of ten is 0.30000000000000004), so it is corrected against
    the edges themselves.
    """
    step = 1.0 / bins
    guess = F.least(F.greatest(F.floor(p * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    up = F.when((guess + 1 <= bins - 1) & ((guess + 1) * F.lit(step) < p), guess + 1) \
        .otherwise(guess)
    return F.when((up >= 1) & (up * F.lit(step) >= p), up - 1).otherwise(up)


def calibration_bins(rows: DataFrame, bins: int = DEFAULT_BINS,
                     group: str = "model_path") -> DataFrame:
    """Per group and non-empty bin: samples, mean p, observed rate and their gap."""
    step = 1.0 / bins
    binned = rows.withColumn("bin", probability_bin(F.col("p"), bins))
    agg = binned.groupBy(group, "bin").agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("p").alias("predicted_probability"),
        F.avg(F.col("y").cast("double")).alias("observed_rate"))
    return agg.select(
        group, "bin", (F.col("bin") * F.lit(step)).alias("bin_lower"),
        ((F.col("bin") + 1) * F.lit(step)).alias("bin_upper"), "samples",
        "predicted_probability", "observed_rate",
        F.abs(F.col("predicted_probability") - F.col("observed_rate")).alias("calibration_error"))


def calibration_accuracy(bins_df: DataFrame, group: str = "model_path") -> DataFrame:
    """1 - the sample-weighted mean calibration error of each group's bins."""
    agg = bins_df.groupBy(group).agg(
        F.sum("samples").alias("samples"),
        F.sum(F.col("samples") * F.col("calibration_error")).alias("_w"))
    return agg.select(group, F.col("samples").cast("bigint").alias("samples"),
                      (1 - F.col("_w") / F.col("samples")).alias("calibration_accuracy"))


def brier_score(rows: DataFrame, group: str = "model_path") -> DataFrame:
    return rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.pow(F.col("p") - F.col("y"), 2)).alias("brier_score"))


def log_loss_term(eps: float) -> Column:
    p = F.least(F.greatest(F.col("p"), F.lit(eps)), F.lit(1 - eps))
    y = F.col("y").cast("double")
    return -(y * F.log(p) + (1 - y) * F.log(1 - p))


def log_loss(rows: DataFrame, group: str = "model_path", eps: float = LOG_LOSS_EPS) -> DataFrame:
    return rows.groupBy(group).agg(F.count(F.lit(1)).alias("rows"),
                                   F.avg(log_loss_term(eps)).alias("log_loss"))


def _auc_from_counts(ranked: DataFrame, group: str) -> DataFrame:
    """AUC from per-score (pos, neg) counts and the negatives scored lower
    (``_below``): each positive wins against those and ties with the equal ones
    (half)."""
    agg = ranked.groupBy(group).agg(
        F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives"),
        F.sum(F.col("_pos").cast("double")
              * (F.col("_below").cast("double") + F.col("_neg") / 2.0)).alias("_num"))
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    return agg.select(
        group, F.col("positives").cast("bigint").alias("positives"),
        F.col("negatives").cast("bigint").alias("negatives"),
        F.when(both, F.col("_num") / (F.col("positives").cast("double")
                                      * F.col("negatives"))).alias("roc_auc"))


def _score_counts(rows: DataFrame, group: str, score: Column) -> DataFrame:
    return rows.groupBy(group, score.alias("_score")).agg(
        F.count_if(F.col("y") == 1).alias("_pos"), F.count_if(F.col("y") == 0).alias("_neg"))


def roc_auc(rows: DataFrame, group: str = "model_path") -> DataFrame:
    """Exact ROC AUC per group over all rows; NULL without both classes."""
    counts = _score_counts(rows, group, F.col("p"))
    return _auc_from_counts(
        prefix_sum(counts, [group], [F.col("_score")], "_neg", "_below"), group)


def roc_auc_binned(rows: DataFrame, group: str = "model_path",
                   thresholds: int = AUC_THRESHOLDS) -> DataFrame:
    """ROC AUC from scores bucketed into at most ``thresholds`` equal-width bins.

    Only ``groups x thresholds`` counts leave the map side, so a plain window
    over each group's counts is enough; positives and negatives stay exact.
    """
    bucket = F.least(F.greatest(F.floor(F.col("p") * thresholds), F.lit(0)),
                     F.lit(thresholds - 1)).cast("int")
    lower = (Window.partitionBy(group).orderBy("_score")
             .rowsBetween(Window.unboundedPreceding, -1))
    counts = _score_counts(rows, group, bucket).withColumn(
        "_below", F.coalesce(F.sum("_neg").over(lower), F.lit(0)))
    auc = _auc_from_counts(counts, group)
    return auc.withColumnRenamed("roc_auc", "roc_auc_approx")


def model_scorecard(rows: DataFrame, training_runs: DataFrame,
                    bins: int = DEFAULT_BINS) -> DataFrame:
    """Every scoring model's metrics on stored predictions beside the metrics
    recorded for its newest training run."""
    checkpoint_root(rows.sparkSession)
    rows = rows.checkpoint()  # joined once for the sums and the exact AUC
    # one pass: sums for each game and bin hold all that the other metrics need
    sums = rows.groupBy("model_path", "game_id", probability_bin(F.col("p"), bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("p").alias("p"), F.sum("y").alias("y"),
        F.sum(F.pow(F.col("p") - F.col("y"), 2)).alias("squares"),
        F.sum(log_loss_term(LOG_LOSS_EPS)).alias("losses"))
    binned = sums.groupBy("model_path", "bin").agg(
        *[F.sum(c).alias(c) for c in ("n", "p", "y", "squares", "losses")])
    games = sums.groupBy("model_path").agg(F.count_distinct("game_id").alias("games"))
    total = F.sum("n")
    base = binned.groupBy("model_path").agg(
        total.alias("rows"), (F.sum("squares") / total).alias("brier_score"),
        (F.sum("losses") / total).alias("log_loss"), (F.sum("p") / total).alias("mean_probability"),
        (F.sum("y") / total).alias("home_win_rate"),
        (1 - F.sum(F.abs(F.col("p") - F.col("y"))) / total).alias("calibration_accuracy"))
    auc = roc_auc(rows).select("model_path", "roc_auc")
    recorded = training_runs.groupBy("model_path").agg(
        F.max(F.struct("created_at", "run_id", "roc_auc")).alias("_r")).select(
        "model_path", F.col("_r.roc_auc").alias("recorded_roc_auc"),
        F.col("_r.created_at").alias("recorded_at"))
    return (base.join(auc, "model_path").join(games, "model_path")
            .join(recorded, "model_path", "left")
            .select("model_path", "rows", "games", "brier_score", "log_loss", "roc_auc",
                    "calibration_accuracy", "mean_probability", "home_win_rate",
                    "recorded_roc_auc", "recorded_at"))


def feature_drift(training: DataFrame, live: DataFrame) -> DataFrame:
    """For each model feature, how far the live values' distribution is from the
    training values': the greatest gap between their cumulative shares (0: equal, 1:
    apart), with both means and row counts.

    Equal values are counted first, so that only distinct ones are put in order.
    """
    def values(rows: DataFrame, side: str) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x"))
                          for f in FEATURES])
        return rows.select(F.inline(pairs)).groupBy("feature", "x").agg(
            F.count(F.lit(1)).alias(side))

    counts = (values(training, "training").unionByName(values(live, "live"), allowMissingColumns=True)
              .groupBy("feature", "x").agg(*[F.coalesce(F.sum(s), F.lit(0)).alias(s)
                                             for s in ("training", "live")]))
    totals = counts.groupBy("feature").agg(
        *[F.sum(s).alias(f"{s}_rows") for s in ("training", "live")],
        *[(F.sum(F.col("x") * F.col(s)) / F.nullif(F.sum(s), F.lit(0))).alias(f"{s}_mean")
          for s in ("training", "live")])
    # shares brought to one denominator, so that the running gap is a sum of whole numbers
    gap = (F.col("training").cast("decimal(38,0)") * F.col("live_rows")
           - F.col("live").cast("decimal(38,0)") * F.col("training_rows")).cast("decimal(38,0)")
    steps = counts.join(totals, "feature").withColumn("_gap", gap)
    ranked = prefix_sum(steps, ["feature"], [F.col("x")], "_gap", "_before")
    both = F.col("training_rows").cast("double") * F.col("live_rows")
    greatest = ranked.groupBy("feature").agg(F.max(F.abs(F.col("_before") + F.col("_gap"))).alias("_gap"))
    every = training.sparkSession.createDataFrame([(f,) for f in FEATURES], "feature string")
    return every.join(totals, "feature", "left").join(greatest, "feature", "left").select(
        "feature", F.when(both > 0, F.col("_gap").cast("double") / both).alias("distance"),
        "training_mean", "live_mean",
        *[F.coalesce(f"{s}_rows", F.lit(0)).cast("bigint").alias(f"{s}_rows")
          for s in ("training", "live")])
