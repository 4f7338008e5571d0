"""Training and scoring jobs for the home-win-probability model.

``train_win_model`` fits boosted trees on training games only, evaluates them
on held-out games with the same metric operators the reports use, and saves
the model and its artifacts. ``score_plays`` and ``score_states`` load a saved
model once and apply it map-side to every row.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.features import FEATURES, feature_map, with_features
from courtline.operators import evaluation as ev
from courtline.operators import features as fe
from courtline.operators import model as mo
from courtline.operators.common import is_eligible
from courtline.operators.predictions import current_predictions
from courtline.operators.reports import latest_training_run
from courtline.session import checkpoint_root, scratch_path
from courtline.sources.tables import Tables
from courtline.sources.warehouse import Warehouse

RESULT_COLUMNS = ["train_rows", "test_rows", "train_games", "test_games", "brier_score",
                  "log_loss", "roc_auc", "calibration_accuracy"]


class TrainingCheckFailed(RuntimeError):
    """Raised before fitting when the split cannot support a model."""


def _now() -> dt.datetime:
    """The present instant; the zone stays on it, so the session can't misread it."""
    return dt.datetime.now(dt.timezone.utc)


def train_win_model(spark: SparkSession, plays: DataFrame, model_path: str,
                    artifact_dir: str | None = None, warehouse: Warehouse | None = None,
                    test_size: float = 0.2, seed: int = 42, min_games: int = 20,
                    **model_params) -> DataFrame:
    """Fit, evaluate and save the model; return one row of sizes and metrics.

    Fails before fitting (writing nothing) when the guard does not pass.
    Artifacts: ``training_metrics`` (JSON with the feature list),
    ``calibration_bins`` and ``feature_importance`` (CSV). With a warehouse, a
    ``training_runs`` row is appended.
    """
    checkpoint_root(spark)
    frame = fe.training_frame(plays).checkpoint()
    outcomes = fe.game_outcomes(frame)
    split = fe.split_games(outcomes, test_size, seed).checkpoint()
    check = fe.training_checks(outcomes, split, min_games).first()
    if not check["passed"]:
        raise TrainingCheckFailed(f"training check failed: {check['reason']} "
                                  f"({check['games']} games, {check['classes']} classes)")
    train = frame.join(split.where(~F.col("is_test")).select("game_id"), "game_id", "left_semi")
    test = frame.join(split.where(F.col("is_test")).select("game_id"), "game_id", "left_semi")
    model = mo.fit(train, seed=seed, **model_params)
    model.save(model_path, overwrite=True)

    rows = (mo.home_win_probability(model, test)
            .select(F.lit(model_path).alias("model_path"), "game_id", "play_id",
                    F.col("home_win_probability").alias("p"), F.col("home_win").alias("y"))
            ).checkpoint()
    bins = ev.calibration_bins(rows)
    metrics = (ev.brier_score(rows).join(ev.log_loss(rows).drop("rows"), "model_path")
               .join(ev.roc_auc(rows).select("model_path", "roc_auc"), "model_path")
               .join(ev.calibration_accuracy(bins).drop("samples"), "model_path")).first()
    sizes = {r["side"]: r for r in fe.split_sizes(frame, split).collect()}
    result = {
        "train_rows": int(sizes["train"]["rows"]), "test_rows": int(sizes["test"]["rows"]),
        "train_games": int(sizes["train"]["games"]), "test_games": int(sizes["test"]["games"]),
        "brier_score": float(metrics["brier_score"]), "log_loss": float(metrics["log_loss"]),
        "roc_auc": float(metrics["roc_auc"]) if metrics["roc_auc"] is not None else None,
        "calibration_accuracy": float(metrics["calibration_accuracy"]),
    }
    metrics_json = json.dumps({**result, "features": FEATURES}, sort_keys=True)
    importances = mo.feature_importance(model)
    if artifact_dir:
        spark.createDataFrame([(metrics_json,)], "value string").coalesce(1).write.mode(
            "overwrite").text(f"{artifact_dir}/training_metrics")
        bins.drop("model_path").orderBy("bin").coalesce(1).write.mode("overwrite").option(
            "header", True).csv(f"{artifact_dir}/calibration_bins")
        importance_frame(spark, importances).coalesce(1).write.mode("overwrite").option(
            "header", True).csv(f"{artifact_dir}/feature_importance")
    if warehouse is not None:
        warehouse.ensure_tables(("training_runs",))
        run = {**result, "run_id": str(uuid.uuid4()), "created_at": _now(),
               "model_path": model_path, "metrics_json": metrics_json}
        warehouse.append("training_runs", spark.createDataFrame(
            [tuple(run[f] for f in warehouse.read("training_runs").columns)],
            warehouse.read("training_runs").schema))
    return spark.createDataFrame(
        [tuple(result[c] for c in RESULT_COLUMNS)],
        "train_rows int, test_rows int, train_games int, test_games int, brier_score double, "
        "log_loss double, roc_auc double, calibration_accuracy double")


def load_metrics(spark: SparkSession, artifact_dir: str) -> DataFrame:
    """The metrics a training run wrote (one row, ``features`` as an array)."""
    return spark.read.json(f"{artifact_dir}/training_metrics")


def importance_frame(spark: SparkSession, importances: list[tuple[str, float]]) -> DataFrame:
    """(feature, importance, rank): rank 1 is the largest share, ties by name."""
    from pyspark.sql import Window
    df = spark.createDataFrame([(f, float(v)) for f, v in importances],
                               "feature string, importance double")
    order = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return df.withColumn("rank", F.row_number().over(order).cast("int"))


def score_plays(spark: SparkSession, plays: DataFrame, model_path: str,
                game_id: str | None = None, warehouse: Warehouse | None = None,
                scored_at: dt.datetime | None = None) -> DataFrame:
    """P(home win) of every scorable play (eligible, with a period), or one game's.

    ``scored_at`` is one timestamp for the run. With a warehouse the rows are
    upserted into its prediction store on (game, play, model) and the stored
    rows of this run are returned; other models' rows are untouched.
    """
    model = mo.load(model_path)
    when = scored_at or _now()
    rows = fe.play_features(plays, game_id).where(F.col("period").isNotNull())
    scored = mo.home_win_probability(model, rows).select(
        "game_id", "play_id", F.lit(model_path).alias("model_path"), "home_win_probability",
        F.lit(when).cast("timestamp").alias("scored_at"))
    if warehouse is None:
        return scored
    warehouse.ensure_tables(("predictions",))
    warehouse.merge("predictions", scored)
    return warehouse.read("predictions").where(
        (F.col("model_path") == model_path) & (F.col("scored_at") == F.lit(when)))


def refresh_predictions(spark: SparkSession, plays: DataFrame, predictions: DataFrame, model_path: str,
                        saved_at: str | None = None, warehouse: Warehouse | None = None,
                        scored_at: dt.datetime | None = None) -> DataFrame:
    """Score only what ``model_path`` has not scored (``missing``) or scored before the
    play was last stored (``stale``); one row for each such play with the probability it
    replaces. With a warehouse the rows are upserted into its prediction store.

    The model is loaded from ``saved_at`` when it lies elsewhere than its name says; a
    missing model is an error, also when nothing is due.
    """
    checkpoint_root(spark)
    model = mo.load(saved_at or model_path)
    store = current_predictions(predictions.where(F.col("model_path") == model_path)).select(
        "game_id", "play_id", F.col("home_win_probability").alias("previous_probability"),
        F.col("scored_at").alias("_scored_at"))
    reason = (F.when(F.col("_scored_at").isNull(), F.lit("missing"))
              .when(F.col("updated_at") > F.col("_scored_at"), F.lit("stale")))
    scorable = plays.where(is_eligible() & F.col("period").isNotNull())
    due = (scorable.join(store, ["game_id", "play_id"], "left").withColumn("reason", reason)
           .where(F.col("reason").isNotNull()))
    scored = mo.home_win_probability(model, with_features(due)).select(
        "game_id", "play_id", F.lit(model_path).alias("model_path"), "reason", "previous_probability",
        "home_win_probability", F.lit(scored_at or _now()).cast("timestamp").alias("scored_at"))
    # stored first: the merge changes what the plan reads
    scored = scored.checkpoint()
    if warehouse is not None:
        warehouse.ensure_tables(("predictions",))
        warehouse.merge("predictions", scored)
    return scored


def scoring_report(scored: DataFrame, model_path: str, game_id: str | None = None) -> DataFrame:
    """One row of what a scoring run did: the model, the rows it scored and
    the game it was limited to (NULL for all games)."""
    return scored.agg(F.count(F.lit(1)).alias("scored_rows")).select(
        F.lit(model_path).alias("model_path"), "scored_rows",
        F.lit(game_id).cast("string").alias("game_id"))


def score_states(spark: SparkSession, states: DataFrame, model_path: str,
                 rejected_path: str | None = None) -> DataFrame:
    """Probability, model path and feature map of every accepted game state.

    Rejected states and their errors are written to ``rejected_path`` (Parquet)
    when given. A missing model is an error.
    """
    model = mo.load(model_path)
    if rejected_path:
        (fe.validate_states(states).where(~F.col("valid"))
         .select("request_id", "received_at", "errors")
         .write.mode("append").parquet(rejected_path))
    rows = fe.state_features(states)
    return mo.home_win_probability(model, rows).select(
        "request_id", "home_win_probability", F.lit(model_path).alias("model_path"),
        feature_map().alias("features"))


# -- jobs over a folder of stored tables -------------------------------------------
_TRAINED: dict[str, str] = {}


def trained_model(spark: SparkSession, base_dir: str) -> str:
    """Path of a model trained on ``base_dir``'s plays (trained once per session)."""
    key = f"{spark.sparkContext.applicationId}:{base_dir}"
    if key not in _TRAINED:
        root = scratch_path(spark, "model")
        train_win_model(spark, Tables(spark, base_dir).plays, f"{root}/model",
                        artifact_dir=f"{root}/artifacts")
        _TRAINED[key] = f"{root}/model"
    return _TRAINED[key]


def train_win_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train on the stored plays; model, artifacts and the run row go to a
    fresh folder under the checkpoint root."""
    root = scratch_path(spark, "model")
    wh = Warehouse(spark, f"{root}/warehouse")
    result = train_win_model(spark, Tables(spark, base_dir).plays, f"{root}/model",
                             artifact_dir=f"{root}/artifacts", warehouse=wh)
    _TRAINED[f"{spark.sparkContext.applicationId}:{base_dir}"] = f"{root}/model"
    return result


def feature_importance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    model = mo.load(trained_model(spark, base_dir))
    return importance_frame(spark, mo.feature_importance(model))


def score_plays_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every scorable stored play with the model trained on the tables,
    upserting into a copy of the prediction store."""
    from courtline.plans.warehouse_jobs import warehouse_from
    path = trained_model(spark, base_dir)
    wh = warehouse_from(spark, base_dir, ("predictions",))
    return score_plays(spark, Tables(spark, base_dir).plays, path, warehouse=wh)


def score_states_job(spark: SparkSession, base_dir: str) -> DataFrame:
    path = trained_model(spark, base_dir)
    rejected = scratch_path(spark, "rejected_states")
    return score_states(spark, Tables(spark, base_dir).game_states, path, rejected)


def refresh_predictions_job(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Bring a copy of the prediction store up to date for ``model_path``, by default the
    newest training run's; the model is one trained on the stored plays."""
    from courtline.plans.warehouse_jobs import warehouse_from
    tb = Tables(spark, base_dir)
    newest = latest_training_run(tb.training_runs).first()
    wh = warehouse_from(spark, base_dir, ("predictions",))
    return refresh_predictions(spark, tb.plays, wh.read("predictions"), model_path or newest["model_path"],
                               saved_at=trained_model(spark, base_dir), warehouse=wh)
