"""Jobs over model inputs and stored predictions: eligibility, features, the
train/test split, evaluation of stored probabilities and service latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtline.operators import artifacts as ar
from courtline.operators import evaluation as ev
from courtline.operators import features as fe
from courtline.operators import latency as la
from courtline.operators import predictions as pr
from courtline.operators import reliability as rl
from courtline.operators.reports import latest_training_run
from courtline.sources.tables import Tables


def eligible_plays(spark: SparkSession, base_dir: str, game_id: str | None = None) -> DataFrame:
    return fe.eligible_plays(Tables(spark, base_dir).plays, game_id)


def eligibility_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return fe.eligibility_breakdown(Tables(spark, base_dir).plays)


def play_features(spark: SparkSession, base_dir: str, game_id: str | None = None) -> DataFrame:
    return fe.play_features(Tables(spark, base_dir).plays, game_id)


def validate_states(spark: SparkSession, base_dir: str) -> DataFrame:
    return fe.validate_states(Tables(spark, base_dir).game_states).select(
        "request_id", "valid", "errors")


def state_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return fe.state_features(Tables(spark, base_dir).game_states)


def training_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    return fe.training_frame(Tables(spark, base_dir).plays)


def game_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return fe.game_outcomes(training_frame(spark, base_dir))


def split_games(spark: SparkSession, base_dir: str, test_size: float = 0.2,
                seed: int = 42) -> DataFrame:
    return fe.split_games(game_outcomes(spark, base_dir), test_size, seed)


def split_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    frame = training_frame(spark, base_dir)
    return fe.split_sizes(frame, fe.split_games(fe.game_outcomes(frame)))


def training_checks(spark: SparkSession, base_dir: str, min_games: int = 20) -> DataFrame:
    outcomes = game_outcomes(spark, base_dir)
    return fe.training_checks(outcomes, fe.split_games(outcomes), min_games)


def _evaluation_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    tb = Tables(spark, base_dir)
    return ev.evaluation_rows(tb.predictions, fe.training_frame(tb.plays))


def calibration_bins(spark: SparkSession, base_dir: str, bins: int = 10) -> DataFrame:
    return ev.calibration_bins(_evaluation_rows(spark, base_dir), bins)


def calibration_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.calibration_accuracy(ev.calibration_bins(_evaluation_rows(spark, base_dir)))


def brier_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.brier_score(_evaluation_rows(spark, base_dir))


def log_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.log_loss(_evaluation_rows(spark, base_dir))


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.roc_auc(_evaluation_rows(spark, base_dir))


def roc_auc_binned(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.roc_auc_binned(_evaluation_rows(spark, base_dir))


def model_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.model_scorecard(_evaluation_rows(spark, base_dir),
                              Tables(spark, base_dir).training_runs)


def latency_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return la.latency_summary(Tables(spark, base_dir).request_log)


def latency_percentiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return la.latency_percentiles_approx(Tables(spark, base_dir).request_log)


def scoring_backlog(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Plays ``model_path`` still has to score; by default the model of the
    newest training run, the one a scoring run would pick up."""
    tb = Tables(spark, base_dir)
    model = model_path if model_path is not None else latest_training_run(tb.training_runs)
    return pr.scoring_backlog(fe.eligible_plays(tb.plays), tb.predictions, model)


def stale_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    tb = Tables(spark, base_dir)
    return pr.stale_predictions(tb.plays, tb.predictions)


def feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    tb = Tables(spark, base_dir)
    return ev.feature_drift(fe.training_frame(tb.plays), fe.state_features(tb.game_states))


def training_artifacts(spark: SparkSession, base_dir: str) -> DataFrame:
    return ar.training_artifacts(Tables(spark, base_dir).artifact_files)


def metric_intervals(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    return rl.metric_intervals(_evaluation_rows(spark, base_dir), seed)


def compare_models(spark: SparkSession, base_dir: str) -> DataFrame:
    return rl.compare_models(_evaluation_rows(spark, base_dir))


def recalibrated_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every current prediction with its probability corrected by the outcomes of the
    training games; ``is_test`` marks games that the correction has not seen."""
    split = split_games(spark, base_dir).select("game_id", "is_test")
    fitting = _evaluation_rows(spark, base_dir).join(split.where("NOT is_test"), "game_id", "left_semi")
    store = pr.current_predictions(Tables(spark, base_dir).predictions)
    return rl.recalibrate(store, fitting).join(split, "game_id", "left").select(
        "game_id", "play_id", "model_path", "home_win_probability", "recalibrated_probability", "is_test")
