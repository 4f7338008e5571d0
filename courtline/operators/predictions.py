"""The prediction store and what the reports read from it.

``predictions`` is the appended output of scoring runs. The store keeps, per
play and model, the newest probability; reports show for each game only the
model that wrote its predictions most recently, with no fallback to others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.operators.common import only_game

PLAY_LOG_COLUMNS = ["game_id", "play_id", "sequence_number", "period", "clock_display",
                    "home_score", "away_score", "score_margin", "play_type_text", "text"]


def current_predictions(predictions: DataFrame) -> DataFrame:
    """Newest probability per (game_id, play_id, model_path).

    Exact repeats collapse; on equal ``scored_at`` the greater probability wins.
    """
    best = predictions.groupBy("game_id", "play_id", "model_path").agg(
        F.max(F.struct("scored_at", "home_win_probability")).alias("_b"))
    return best.select("game_id", "play_id", "model_path",
                       F.col("_b.home_win_probability").alias("home_win_probability"),
                       F.col("_b.scored_at").alias("scored_at"))


def latest_model(predictions: DataFrame) -> DataFrame:
    """Per game, the model with the newest ``max(scored_at)``; ties go to the
    greater model path."""
    per_model = predictions.groupBy("game_id", "model_path").agg(
        F.max("scored_at").alias("last_scored_at"))
    best = per_model.groupBy("game_id").agg(
        F.max(F.struct("last_scored_at", "model_path")).alias("_b"))
    return best.select("game_id", F.col("_b.model_path").alias("model_path"),
                       F.col("_b.last_scored_at").alias("last_scored_at"))


def latest_model_probabilities(predictions: DataFrame) -> DataFrame:
    """(game_id, play_id, home_win_probability) of each game's latest model.

    The store and the latest-model pick are partial aggregates; their join is
    on (game, model), where a game with very many predictions is split by
    adaptive skew-join handling rather than sent to one task.
    """
    store = current_predictions(predictions)
    latest = latest_model(predictions).select("game_id", "model_path")
    return (store.join(latest, ["game_id", "model_path"], "inner")
            .select("game_id", "play_id", "home_win_probability"))


def play_log(plays: DataFrame, predictions: DataFrame, game_id: str | None = None,
             extra_columns: list[str] | None = None) -> DataFrame:
    """Every play (of one game if given) with its latest-model probability.

    The game filter is applied to both inputs before any shuffle, so a one-game
    page reads only that game's rows. Plays join probabilities on the full
    (game, play) key.
    """
    cols = PLAY_LOG_COLUMNS + [c for c in (extra_columns or []) if c not in PLAY_LOG_COLUMNS]
    p = only_game(plays, game_id).select(*cols)
    probs = latest_model_probabilities(only_game(predictions, game_id))
    log = p.join(probs, ["game_id", "play_id"], "left")
    return log.select(*PLAY_LOG_COLUMNS[:8], "home_win_probability", *PLAY_LOG_COLUMNS[8:],
                      *[c for c in cols if c not in PLAY_LOG_COLUMNS])


def scoring_backlog(eligible: DataFrame, predictions: DataFrame,
                    model_path: str | DataFrame) -> DataFrame:
    """Scorable plays (eligible, with a period) that ``model_path`` has not scored.

    ``model_path`` is exact text or a one-row frame with a ``model_path`` column.
    Scoring exactly these rows and appending them empties the backlog.
    """
    todo = eligible.where(F.col("period").isNotNull()).select("game_id", "play_id",
                                                            "sequence_number")
    if isinstance(model_path, DataFrame):
        done = predictions.join(model_path.select("model_path"), "model_path", "left_semi")
    else:
        done = predictions.where(F.col("model_path") == F.lit(model_path))
    return todo.join(done.select("game_id", "play_id"), ["game_id", "play_id"], "left_anti")


def stale_predictions(plays: DataFrame, predictions: DataFrame) -> DataFrame:
    """Current predictions older than the stored play they score."""
    store = current_predictions(predictions)
    return (store.join(plays.select("game_id", "play_id", "updated_at"), ["game_id", "play_id"])
            .where(F.col("updated_at") > F.col("scored_at"))
            .select("game_id", "play_id", "model_path", "scored_at", "updated_at"))
