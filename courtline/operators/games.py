"""Per-game measures: final scores, lead changes, probability range, game stats.

Every measure is one pass over the plays of all games: ordered picks are
``max_by`` / ``min_by`` on the play order, reduced in every task before rows move,
and the only ordered scan, the lead-change count, runs on blocks of consecutive
plays, so no game is gathered in one task however large it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.operators.common import PLAY_ORDER, both_scores, is_eligible, play_order

GAME_STATS_COLUMNS = [
    "home_score_final", "away_score_final", "winner", "total_score", "final_margin",
    "abs_final_margin", "opening_home_win_probability", "final_home_win_probability",
    "win_probability_swing", "lead_changes", "largest_home_lead", "largest_away_lead",
    "scored_plays", "total_plays",
]


def _scores_at(cond: Column) -> Column:
    return F.max_by(F.struct("home_score", "away_score"), F.when(cond, play_order()))


def final_scores(plays: DataFrame) -> DataFrame:
    """Final score as reports read it (last play with both scores) and as the
    training label reads it (last eligible play)."""
    agg = plays.groupBy("game_id").agg(
        _scores_at(both_scores()).alias("_f"),
        _scores_at(is_eligible()).alias("_l"),
        F.count_if(both_scores()).alias("_n"))
    return agg.where(F.col("_n") > 0).select(
        "game_id",
        F.col("_f.home_score").alias("final_home_score"),
        F.col("_f.away_score").alias("final_away_score"),
        F.col("_l.home_score").alias("label_home_score"),
        F.col("_l.away_score").alias("label_away_score"))


#: Sequence numbers in one block of plays that is scanned in order.
BLOCK_PLAYS = 4096


def lead_change_counts(rows: DataFrame, through_ties: bool = False,
                       block_plays: int = BLOCK_PLAYS) -> DataFrame:
    """(game_id, lead_changes) for every game in ``rows`` (plays with both
    scores: game_id, sequence_number, play_id, score_margin).

    A lead change is a pair of consecutive counted plays (non-NULL margin;
    with ``through_ties`` also non-zero) whose margin signs multiply below
    zero. Counting needs play order, but a game may be huge, so it is not
    gathered in one task: each block of ``block_plays`` sequence numbers counts
    its own changes and reports its first and last sign, and the blocks of a
    game are stitched in order.
    """
    counted = F.col("score_margin").isNotNull()
    if through_ties:
        counted = counted & (F.col("score_margin") != 0)
    signed = rows.select("game_id", *PLAY_ORDER,
                         F.when(counted, F.signum("score_margin")).alias("_sign"),
                         F.floor(F.col("sequence_number") / block_plays).alias("_slice"))
    earlier = (Window.partitionBy("game_id", "_slice").orderBy(*PLAY_ORDER)
               .rowsBetween(Window.unboundedPreceding, -1))
    local = signed.withColumn("_prev", F.last("_sign", ignorenulls=True).over(earlier))
    at = F.when(F.col("_sign").isNotNull(), play_order())
    slices = local.groupBy("game_id", "_slice").agg(
        F.count_if(F.col("_sign") * F.col("_prev") < 0).alias("_inner"),
        F.min_by("_sign", at).alias("_first"),
        F.max_by("_sign", at).alias("_last"))
    before = (Window.partitionBy("game_id").orderBy("_slice")
              .rowsBetween(Window.unboundedPreceding, -1))
    stitched = slices.withColumn("_carry", F.last("_last", ignorenulls=True).over(before))
    return stitched.groupBy("game_id").agg(
        (F.sum("_inner") + F.count_if(F.col("_carry") * F.col("_first") < 0))
        .cast("int").alias("lead_changes"))


def lead_changes(plays: DataFrame, through_ties: bool = False) -> DataFrame:
    """How often the lead passes between teams, per game with a scored play.

    By default a lead lost through a tie (+, 0, -) does not count; with
    ``through_ties`` tied plays are skipped first, so it does.
    """
    scored = plays.where(both_scores()).select("game_id", *PLAY_ORDER, "score_margin")
    return lead_change_counts(scored, through_ties)


def probability_range(log: DataFrame) -> DataFrame:
    """Opening, closing, lowest and highest probability per game, and the swing."""
    p = F.col("home_win_probability")
    has = F.when(p.isNotNull(), play_order())
    agg = log.where(p.isNotNull()).groupBy("game_id").agg(
        F.min_by(p, has).alias("opening_probability"),
        F.max_by(p, has).alias("final_probability"),
        F.min(p).alias("min_probability"),
        F.max(p).alias("max_probability"),
        F.count(p).alias("predicted_plays"))
    return agg.select("game_id", "opening_probability", "final_probability", "min_probability",
                      "max_probability",
                      (F.col("max_probability") - F.col("min_probability")).alias("swing"),
                      "predicted_plays")


def latest_probability(log: DataFrame) -> DataFrame:
    """The last play with a probability, per game."""
    p = F.col("home_win_probability")
    agg = log.where(p.isNotNull()).groupBy("game_id").agg(
        F.max(F.struct(*PLAY_ORDER, "home_win_probability")).alias("_l"))
    return agg.select("game_id", F.col("_l.play_id").alias("play_id"),
                      F.col("_l.sequence_number").alias("sequence_number"),
                      F.col("_l.home_win_probability").alias("home_win_probability"))


def game_stats(log: DataFrame, through_ties: bool = False,
               plays: DataFrame | None = None) -> DataFrame:
    """Fourteen measures per game with at least one scored play.

    ``log`` is a play log (plays with their latest-model probability) for all
    games. Scored plays have both scores, predicted plays a probability; the
    two sets are independent. A tie is an ``Away`` win, and the largest leads
    are not floored at zero, as the published reports show them.
    ``scored_plays`` counts predicted plays. All measures but the lead changes
    are one partial aggregate per game; lead changes come from
    :func:`lead_change_counts` and are joined on the game id. They need no
    probability: given the ``plays`` behind the log, they are counted from
    those, and the log is built only once.
    """
    p = F.col("home_win_probability")
    has_p = F.when(p.isNotNull(), play_order())
    lead_margin = F.when(both_scores(), F.col("score_margin"))
    agg = log.groupBy("game_id").agg(
        _scores_at(both_scores()).alias("_f"),
        F.min_by(p, has_p).alias("opening_home_win_probability"),
        F.max_by(p, has_p).alias("final_home_win_probability"),
        (F.max(p) - F.min(p)).alias("win_probability_swing"),
        F.max(lead_margin).alias("largest_home_lead"),
        F.abs(F.min(lead_margin)).alias("largest_away_lead"),
        F.count(p).alias("scored_plays"),
        F.count(F.lit(1)).alias("total_plays"),
        F.count_if(both_scores()).alias("_n"))
    changes = lead_change_counts(
        (log if plays is None else plays).where(both_scores())
        .select("game_id", *PLAY_ORDER, "score_margin"), through_ties)
    home, away = F.col("_f.home_score"), F.col("_f.away_score")
    return agg.where(F.col("_n") > 0).join(changes, "game_id", "left").select(
        "game_id",
        home.alias("home_score_final"),
        away.alias("away_score_final"),
        F.when(home > away, F.lit("Home")).otherwise(F.lit("Away")).alias("winner"),
        (home + away).alias("total_score"),
        (home - away).alias("final_margin"),
        F.abs(home - away).alias("abs_final_margin"),
        "opening_home_win_probability", "final_home_win_probability", "win_probability_swing",
        F.coalesce(F.col("lead_changes"), F.lit(0)).alias("lead_changes"),
        "largest_home_lead", "largest_away_lead", "scored_plays", "total_plays")


def win_probability_added(log: DataFrame, games: DataFrame,
                          block_plays: int = BLOCK_PLAYS) -> DataFrame:
    """How much each play with a probability moved the home team's chance to win since
    the one before it, and the same from the side of the play's team.

    ``log`` is a play log with ``team_id``. Like the lead changes, the plays are
    compared in blocks, and each block's first play with the end of the block before.
    """
    p = F.col("home_win_probability")
    rows = log.where(p.isNotNull()).select(
        "game_id", *PLAY_ORDER, "team_id", p.alias("home_win_probability"),
        F.floor(F.col("sequence_number") / block_plays).alias("_slice"))
    inside = Window.partitionBy("game_id", "_slice").orderBy(*PLAY_ORDER)
    ends = rows.groupBy("game_id", "_slice").agg(F.max_by(p, play_order()).alias("_end"))
    before = ends.select("game_id", "_slice", F.lag("_end").over(
        Window.partitionBy("game_id").orderBy("_slice")).alias("_carry"))
    sides = games.select("game_id", "home_team_id", "away_team_id")
    change = F.col("change")
    return (rows.withColumn("_prev", F.lag(p).over(inside))
            .join(before, ["game_id", "_slice"]).join(sides, "game_id", "left")
            .withColumn("change", p - F.coalesce("_prev", "_carry"))
            .select("game_id", "play_id", "team_id", "home_win_probability", "change",
                    F.when(F.col("team_id") == F.col("home_team_id"), change)
                    .when(F.col("team_id") == F.col("away_team_id"), -change).alias("team_change")))


GAME_COLUMNS = ["game_id", "game_date", "short_name", "status", "home_team_abbrev",
                "away_team_abbrev"]


def games_with_stats(games: DataFrame, stats: DataFrame) -> DataFrame:
    """Every stored game with its measures; NULL measures for games without any."""
    return games.select(*GAME_COLUMNS).join(stats, "game_id", "left").select(
        *GAME_COLUMNS, *GAME_STATS_COLUMNS)
