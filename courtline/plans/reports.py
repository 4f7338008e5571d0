"""Report and status-page jobs over the stored warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtline.operators import games as g
from courtline.operators import players as pl
from courtline.operators import predictions as pr
from courtline.operators import reports as r
from courtline.operators import teams as t
from courtline.operators.common import only_game
from courtline.operators.daily_counts import daily_distinct_counts as daily_distinct_counts_of
from courtline.operators.daily_counts import update_daily_summaries
from courtline.operators.features import eligible_plays
from courtline.operators.forecast import forecast_games as forecasts_of
from courtline.operators.ratings import team_ratings as team_ratings_of
from courtline.operators.similar_games import similar_games as similar_games_of
from courtline.plans.backtest import game_seasons
from courtline.session import scratch_path
from courtline.sources.tables import Tables


def _log(tb: Tables, game_id: str | None = None) -> DataFrame:
    return pr.play_log(tb.plays, tb.predictions, game_id)


def _stats(tb: Tables, game_id: str | None = None) -> DataFrame:
    return g.game_stats(_log(tb, game_id), plays=only_game(tb.plays, game_id))


def _gws(tb: Tables, game_id: str | None = None) -> DataFrame:
    return g.games_with_stats(only_game(tb.games, game_id), _stats(tb, game_id))


def current_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.current_predictions(Tables(spark, base_dir).predictions)


def latest_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.latest_model(Tables(spark, base_dir).predictions)


def play_log(spark: SparkSession, base_dir: str, game_id: str | None = None) -> DataFrame:
    return _log(Tables(spark, base_dir), game_id)


def final_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return g.final_scores(Tables(spark, base_dir).plays)


def lead_changes(spark: SparkSession, base_dir: str, through_ties: bool = False) -> DataFrame:
    return g.lead_changes(Tables(spark, base_dir).plays, through_ties)


def probability_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return g.probability_range(_log(Tables(spark, base_dir)))


def latest_probability(spark: SparkSession, base_dir: str) -> DataFrame:
    return g.latest_probability(_log(Tables(spark, base_dir)))


def game_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stats(Tables(spark, base_dir))


def games_with_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return _gws(Tables(spark, base_dir))


def team_games(spark: SparkSession, base_dir: str) -> DataFrame:
    return t.team_games(_gws(Tables(spark, base_dir)))


def team_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return t.team_stats(t.team_games(_gws(Tables(spark, base_dir))))


def standings(spark: SparkSession, base_dir: str) -> DataFrame:
    return t.standings(t.team_stats(t.team_games(_gws(Tables(spark, base_dir)))))


def team_list(spark: SparkSession, base_dir: str) -> DataFrame:
    return t.team_list(Tables(spark, base_dir).games)


def game_list(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.game_list(Tables(spark, base_dir).games)


def season_board(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.season_board(_gws(Tables(spark, base_dir)))


def game_calendar(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    return r.game_calendar(Tables(spark, base_dir).games, tz)


def month_list(spark: SparkSession, base_dir: str, tz: str = "UTC") -> DataFrame:
    return r.month_list(Tables(spark, base_dir).games, tz)


def filter_games(spark: SparkSession, base_dir: str, team: str | None = None,
                 month: str | None = None, min_swing: int = 0) -> DataFrame:
    tb = Tables(spark, base_dir)
    return r.filter_games(_gws(tb), tb.games, team, month, min_swing)


def newest_game(spark: SparkSession, base_dir: str) -> str | None:
    """The id of the newest dated game, the page the report opens on."""
    games = Tables(spark, base_dir).games.select("game_id", "game_date")
    first = games.orderBy(*r.newest_first()).first()
    return first["game_id"] if first else None


def game_detail(spark: SparkSession, base_dir: str, game_id: str | None = None) -> DataFrame:
    """One game's row; without ``game_id`` the newest game is shown."""
    # the id is known before the plan is made, so it reaches every scan
    pick = game_id if game_id is not None else newest_game(spark, base_dir) or ""
    return r.game_detail(_gws(Tables(spark, base_dir), pick), pick)


def game_detail_plays(spark: SparkSession, base_dir: str, game_id: str) -> DataFrame:
    """The game page's play list, in play order."""
    return _log(Tables(spark, base_dir), game_id).orderBy("sequence_number", "play_id")


def probability_timeline(spark: SparkSession, base_dir: str,
                         game_id: str | None = None) -> DataFrame:
    return r.probability_timeline(_log(Tables(spark, base_dir), game_id))


def margin_timeline(spark: SparkSession, base_dir: str, game_id: str | None = None) -> DataFrame:
    return r.margin_timeline(Tables(spark, base_dir).plays, game_id)


def game_captions(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.game_captions(_gws(Tables(spark, base_dir)))


def season_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    tb = Tables(spark, base_dir)
    log = _log(tb)
    gws = g.games_with_stats(tb.games, g.game_stats(log, plays=tb.plays))
    return r.season_summary(tb.games, log, gws, tb.training_runs)


def report_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.report_cards(season_summary(spark, base_dir), Tables(spark, base_dir).training_runs)


def win_probability_added(spark: SparkSession, base_dir: str) -> DataFrame:
    tb = Tables(spark, base_dir)
    log = pr.play_log(tb.plays, tb.predictions, extra_columns=["team_id"])
    return g.win_probability_added(log, tb.games)


def games_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.games_by_date(Tables(spark, base_dir).games)


def warehouse_overview(spark: SparkSession, base_dir: str,
                       distinct_plays: bool = False) -> DataFrame:
    tb = Tables(spark, base_dir)
    return r.warehouse_overview(tb.games, tb.plays, tb.predictions, distinct_plays)


def distinct_counts_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    tb = Tables(spark, base_dir)
    return r.distinct_counts_approx(tb.plays, tb.predictions)


def ingest_run_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.ingest_run_status(Tables(spark, base_dir).ingest_runs)


def recent_ingest_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.recent_ingest_runs(Tables(spark, base_dir).ingest_runs)


def recent_training_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return r.recent_training_runs(Tables(spark, base_dir).training_runs)


def team_form(spark: SparkSession, base_dir: str, window: int = 10) -> DataFrame:
    return t.team_form(team_games(spark, base_dir), Tables(spark, base_dir).games, window)


def team_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return team_ratings_of(team_games(spark, base_dir))


def forecast_games(spark: SparkSession, base_dir: str) -> DataFrame:
    """The chance of a home win before tip-off, for every dated game."""
    tb = Tables(spark, base_dir)
    gws = _gws(tb)
    return forecasts_of(gws, game_seasons(tb.games), t.team_form(t.team_games(gws), tb.games))


def similar_games(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five games that unfolded most like each game."""
    return similar_games_of(eligible_plays(Tables(spark, base_dir).plays))


def player_box_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return pl.player_box_scores(Tables(spark, base_dir).plays)


def shooting_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    tb = Tables(spark, base_dir)
    shots = tb.plays.select("game_id", "text").join(game_seasons(tb.games), "game_id")
    return pl.shooting_trends(shots)


def daily_distinct_counts(spark: SparkSession, base_dir: str, summaries: str | None = None) -> DataFrame:
    """Distinct scored plays by day. ``summaries`` names the folder that keeps what earlier
    runs have counted, so only new days are read; without it, all days are counted afresh."""
    path = summaries or scratch_path(spark, "daily-counts")
    update_daily_summaries(Tables(spark, base_dir).predictions, path)
    return daily_distinct_counts_of(spark, path)
