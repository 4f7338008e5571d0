"""Report pages: game picker, season board, filters, captions, timelines and
the warehouse status page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions import formats
from courtline.operators.common import latest_row, number_top, only_game, with_position
from courtline.operators.games import GAME_COLUMNS
from courtline.operators.predictions import current_predictions



def newest_first() -> list:
    """Newest game first, undated games last, then game id."""
    return [F.col("game_date").desc_nulls_last(), F.col("game_id").asc()]


def game_list(games: DataFrame) -> DataFrame:
    """All games, newest first, undated last, numbered."""
    return with_position(games.select(*GAME_COLUMNS), newest_first()).select(
        "position", *GAME_COLUMNS)


def season_board(gws: DataFrame) -> DataFrame:
    """Every game with matchup, finals, margin, total, swing, lead changes and
    final probability, newest first."""
    cols = ["game_id", "game_date", "short_name", "away_team_abbrev", "away_score_final",
            "home_team_abbrev", "home_score_final", "abs_final_margin", "total_score",
            "win_probability_swing", "lead_changes", "final_home_win_probability"]
    return with_position(gws.select(*cols), newest_first()).select("position", *cols)


def game_calendar(games: DataFrame, tz: str = "UTC") -> DataFrame:
    """Each game's calendar day and month label (``November 2025``) in ``tz``."""
    local = F.from_utc_timestamp(F.col("game_date"), tz)
    return games.select("game_id", "game_date", F.to_date(local).alias("game_day"),
                        formats.month_label(local).alias("month"))


def month_list(games: DataFrame, tz: str = "UTC") -> DataFrame:
    """Months with games, in calendar order of their first game."""
    months = (game_calendar(games, tz).where(F.col("month").isNotNull())
              .groupBy("month").agg(F.min("game_date").alias("first_game_date")))
    return with_position(months, [F.col("first_game_date").asc(), F.col("month").asc()]).select(
        "month", "first_game_date", "position")


def filter_games(gws: DataFrame, games: DataFrame, team: str | None = None,
                 month: str | None = None, min_swing: int = 0, tz: str = "UTC") -> DataFrame:
    """Games matching the report filters, newest first.

    ``min_swing`` is an integer percent; a game without a swing counts as 0.
    """
    cal = game_calendar(games, tz).select("game_id", "month")
    rows = gws.join(cal, "game_id", "left")
    if team is not None:
        rows = rows.where((F.col("home_team_abbrev") == team) | (F.col("away_team_abbrev") == team))
    if month is not None:
        rows = rows.where(F.col("month") == month)
    rows = rows.where(F.coalesce(F.col("win_probability_swing"), F.lit(0.0)) >= min_swing / 100)
    return rows.select("game_id", "game_date", "short_name", "home_team_abbrev",
                       "away_team_abbrev", "month", "win_probability_swing").orderBy(*newest_first())


def game_detail(gws: DataFrame, game_id: str | DataFrame) -> DataFrame:
    """The stored row and measures of one game (none if it is not stored).

    ``game_id`` is exact text, or a one-column frame of ids picked by a job.
    """
    cols = ["game_id", "game_date", "short_name", "status", "home_team_abbrev",
            "away_team_abbrev", "home_score_final", "away_score_final",
            "final_home_win_probability", "win_probability_swing", "lead_changes", "total_plays"]
    if isinstance(game_id, DataFrame):
        rows = gws.join(game_id.select("game_id"), "game_id", "left_semi")
    else:
        rows = only_game(gws, game_id)
    return rows.select(*cols)


def probability_timeline(log: DataFrame) -> DataFrame:
    """(sequence, probability) points of every game's probability chart."""
    return log.where(F.col("home_win_probability").isNotNull()).select(
        "game_id", "play_id", "sequence_number", "home_win_probability")


def margin_timeline(plays: DataFrame, game_id: str | None = None) -> DataFrame:
    """(sequence, margin) points of every game's margin chart."""
    return only_game(plays, game_id).where(F.col("score_margin").isNotNull()).select(
        "game_id", "play_id", "sequence_number", "score_margin")


def game_captions(gws: DataFrame) -> DataFrame:
    """Picker label, title, long date, status text and score line of each game."""
    title = F.coalesce(F.col("short_name"), F.col("game_id"))
    home, away = F.col("home_score_final"), F.col("away_score_final")
    scored = home.isNotNull() & away.isNotNull()
    score_part = F.when(scored, F.concat(F.lit(" - "), away.cast("string"), F.lit("-"),
                                         home.cast("string"))).otherwise(F.lit(""))
    score_line = F.when(scored, F.concat(
        F.coalesce(F.col("away_team_abbrev"), F.lit("")), F.lit(" "), away.cast("string"),
        F.lit(" - "), F.coalesce(F.col("home_team_abbrev"), F.lit("")), F.lit(" "),
        home.cast("string"))).otherwise(F.lit("n/a"))
    return gws.select(
        "game_id", title.alias("title"),
        F.concat(title, F.lit(" - "), formats.short_date(F.col("game_date")), score_part)
        .alias("label"),
        formats.long_date(F.col("game_date")).alias("long_date"),
        F.coalesce(F.col("status"), F.lit("unknown")).alias("status_text"),
        score_line.alias("score_line"))


def latest_training_run(training_runs: DataFrame) -> DataFrame:
    """The training run with the greatest ``created_at`` (ties: greatest run id)."""
    columns = ["run_id", "created_at", "model_path", "calibration_accuracy", "roc_auc",
               "train_rows", "test_rows", "log_loss", "brier_score"]
    best = training_runs.agg(F.max_by(F.struct(*columns), F.struct("created_at", "run_id")).alias("_r"))
    return best.select("_r.*")


def season_summary(games: DataFrame, log: DataFrame, gws: DataFrame,
                   training_runs: DataFrame) -> DataFrame:
    """Headline row: games, plays with a probability, average swing, and the
    newest training run's calibration and AUC."""
    g = games.agg(F.count(F.lit(1)).alias("games"))
    s = log.agg(F.count("home_win_probability").alias("scored_plays"))
    a = gws.agg(F.avg("win_probability_swing").alias("avg_swing"))
    t = latest_training_run(training_runs).select("calibration_accuracy", "roc_auc", "model_path")
    one = g.crossJoin(s).crossJoin(a)
    return one.join(t, F.lit(True), "left").select(
        "games", "scored_plays", "avg_swing", "calibration_accuracy", "roc_auc", "model_path")


def report_cards(summary: DataFrame, training_runs: DataFrame) -> DataFrame:
    """The headline figures of the report and its model page as display texts."""
    run = latest_training_run(training_runs).select("train_rows", "test_rows", "log_loss",
                                                    "brier_score")
    cards = [("Games", formats.number, "games"), ("Scored Plays", formats.number, "scored_plays"),
             ("Calibration", formats.pct, "calibration_accuracy"),
             ("ROC AUC", formats.score, "roc_auc"), ("Avg Swing", formats.pct, "avg_swing"),
             ("Train Rows", formats.number, "train_rows"), ("Test Rows", formats.number, "test_rows"),
             ("Log Loss", formats.score, "log_loss"), ("Brier Score", formats.score, "brier_score")]
    return summary.join(run, F.lit(True), "left").select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(label).alias("label"),
                 text(F.col(column)).alias("value"))
        for i, (label, text, column) in enumerate(cards)])))


def games_by_date(games: DataFrame) -> DataFrame:
    """Games per UTC calendar day; undated games form one last group."""
    return (games.groupBy(F.to_date("game_date").alias("game_day"))
            .agg(F.count(F.lit(1)).alias("games"))
            .orderBy(F.col("game_day").asc_nulls_last()))


def warehouse_overview(games: DataFrame, plays: DataFrame, predictions: DataFrame,
                       distinct_plays: bool = False) -> DataFrame:
    """Games, plays, predictions and the latest play update in one row.

    Plays count once per model that scored them (at least once), as the status
    page has always counted them; ``distinct_plays`` counts each play once.
    """
    game_ids = games.select("game_id").where(F.col("game_id").isNotNull()).distinct()
    stored = plays.select("game_id", "play_id", "updated_at").join(game_ids, "game_id",
                                                                   "left_semi")
    per_play = (current_predictions(predictions).groupBy("game_id", "play_id")
                .agg(F.count(F.lit(1)).alias("_n")))
    joined = stored.join(per_play, ["game_id", "play_id"], "left")
    n = F.coalesce(F.col("_n"), F.lit(0))
    play_count = F.count(F.lit(1)) if distinct_plays else F.sum(F.greatest(n, F.lit(1)))
    totals = joined.agg(play_count.cast("bigint").alias("plays"),
                        F.sum(n).cast("bigint").alias("predictions"),
                        F.max("updated_at").alias("latest_play_update"))
    g = game_ids.agg(F.count(F.lit(1)).alias("games"))
    return g.crossJoin(totals).select(
        "games", F.coalesce("plays", F.lit(0)).cast("bigint").alias("plays"),
        F.coalesce("predictions", F.lit(0)).cast("bigint").alias("predictions"),
        "latest_play_update")


def distinct_counts_approx(plays: DataFrame, predictions: DataFrame,
                           rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of games with plays, scored plays and models.

    Each estimate is a mergeable sketch, so the check costs one pass and no
    shuffle of the rows; ``rsd`` is the sketch's relative standard deviation.
    """
    g = plays.agg(F.approx_count_distinct("game_id", rsd).cast("double")
                  .alias("games_with_plays"))
    p = predictions.agg(
        F.approx_count_distinct(F.concat_ws("\u0001", "game_id", "play_id"), rsd)
        .cast("double").alias("scored_plays"),
        F.approx_count_distinct("model_path", rsd).cast("double").alias("models"))
    return g.crossJoin(p)


INGEST_RUN_COLUMNS = ["run_id", "started_at", "finished_at", "source", "requested_events",
                      "successful_events", "total_plays", "status", "error"]


def ingest_run_status(ingest_runs: DataFrame) -> DataFrame:
    """Current state of each ingest run from its opening and closing rows.

    A closing row beats the opening one; among rows of the same kind the latest
    ``finished_at`` (NULL lowest), then the greatest status text wins.
    """
    ranked = ingest_runs.withColumn("_closed", F.col("status") != F.lit("running"))
    cur = latest_row(ranked, ["run_id"], ["_closed", "finished_at", "status"],
                     [c for c in INGEST_RUN_COLUMNS if c not in ("run_id", "finished_at",
                                                                  "status")])
    trunc = F.expr("(unix_micros(finished_at) - unix_micros(started_at)) div 1000000")
    return cur.select(*INGEST_RUN_COLUMNS, trunc.cast("bigint").alias("duration_seconds"))


def recent_ingest_runs(ingest_runs: DataFrame, limit: int = 20) -> DataFrame:
    """The newest ``limit`` runs by start time, numbered."""
    cur = ingest_run_status(ingest_runs)
    order = [F.col("started_at").desc_nulls_last(), F.col("run_id").asc()]
    return number_top(cur, order, limit).select("position", *INGEST_RUN_COLUMNS)


TRAINING_RUN_COLUMNS = ["run_id", "created_at", "model_path", "train_games", "test_games",
                        "train_rows", "test_rows", "brier_score", "log_loss", "roc_auc",
                        "calibration_accuracy"]


def recent_training_runs(training_runs: DataFrame, limit: int = 10) -> DataFrame:
    """The newest ``limit`` training runs, numbered."""
    order = [F.col("created_at").desc_nulls_last(), F.col("run_id").asc()]
    return number_top(training_runs, order, limit).select("position", *TRAINING_RUN_COLUMNS)
