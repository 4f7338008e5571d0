"""Model inputs: eligible plays, the 12 features, labels, request validation,
and the stratified train/test split by game."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.features import FEATURES, with_features
from courtline.operators.common import is_eligible, only_game, play_order
from courtline.operators.ranking import prefix_sum

ELIGIBLE_COLUMNS = ["game_id", "play_id", "sequence_number", "period", "seconds_remaining",
                    "home_score", "away_score", "score_margin", "scoring_play"]

#: Request rules: inclusive bounds of a valid game state.
PERIOD_RANGE = (1, 8)
SECONDS_RANGE = (0, 2880)


def eligible_plays(plays: DataFrame, game_id: str | None = None) -> DataFrame:
    """Plays with both scores, the margin and the seconds remaining known.

    Period and scoring flag may still be NULL; stale plays are kept.
    """
    return only_game(plays, game_id).where(is_eligible()).select(*ELIGIBLE_COLUMNS)


def eligibility_breakdown(plays: DataFrame) -> DataFrame:
    """Per game: plays, eligible plays and why the others are not eligible."""
    clock = F.col("clock_display")
    no_colon = clock.isNotNull() & (clock != "") & ~clock.contains(":")
    agg = plays.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("total_plays"),
        F.count_if(is_eligible()).alias("eligible_plays"),
        F.count_if(F.col("seconds_remaining").isNull()).alias("null_seconds"),
        F.count_if(F.col("home_score").isNull()).alias("null_home_score"),
        F.count_if(F.col("away_score").isNull()).alias("null_away_score"),
        F.count_if(F.col("score_margin").isNull()).alias("null_margin"),
        F.count_if(no_colon).alias("clock_without_colon"),
        F.count_if(F.col("period").isNull()).alias("null_period"))
    return agg.withColumn("eligible_share",
                          F.col("eligible_plays").cast("double") / F.col("total_plays"))


def play_features(plays: DataFrame, game_id: str | None = None) -> DataFrame:
    """The 12 features of every eligible play, keys first, in model order."""
    rows = with_features(eligible_plays(plays, game_id))
    return rows.select("game_id", "play_id", *FEATURES)


def _all_features_known():
    cond = F.lit(True)
    for name in FEATURES:
        cond = cond & F.col(name).isNotNull()
    return cond


def training_frame(plays: DataFrame, label_from: str = "eligible") -> DataFrame:
    """Features of eligible plays with no missing feature, labelled ``home_win``.

    The label comes from the game's last eligible play (even one later dropped
    for a NULL period); a tie is 0. Sub-minute clocks make late plays
    ineligible, so that can differ from the real result: ``label_from="scored"``
    takes the last play with both scores instead, as the reports do. The label is a partial aggregate per game
    joined back on the game id, so a game with very many plays is reduced
    map-side and split by skew-join handling instead of landing in one task.
    """
    if label_from not in ("eligible", "scored"):
        raise ValueError("label_from is 'eligible' or 'scored'")
    eligible = eligible_plays(plays)
    source = eligible if label_from == "eligible" else plays.where(
        F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    labels = source.groupBy("game_id").agg(
        F.max_by(F.struct("home_score", "away_score"), play_order()).alias("_last")).select(
        "game_id", F.when(F.col("_last.home_score") > F.col("_last.away_score"), 1)
        .otherwise(0).alias("home_win"))
    labelled = with_features(eligible).join(labels, "game_id")
    return labelled.where(_all_features_known()).select(
        "game_id", "play_id", "sequence_number", *FEATURES, "home_win")


def game_outcomes(frame: DataFrame) -> DataFrame:
    """One label per game of the training frame."""
    return frame.groupBy("game_id").agg(F.max("home_win").cast("int").alias("label"))


def validate_states(states: DataFrame) -> DataFrame:
    """Errors of each requested game state, in rule order; valid when none."""
    def outside(c, lo, hi=None):
        col = F.col(c)
        bad = col.isNull() | (col < lo)
        return bad | (col > hi) if hi is not None else bad
    errors = F.array_compact(F.array(
        F.when(outside("period", *PERIOD_RANGE), F.lit("period")),
        F.when(outside("seconds_remaining", *SECONDS_RANGE), F.lit("seconds_remaining")),
        F.when(outside("home_score", 0), F.lit("home_score")),
        F.when(outside("away_score", 0), F.lit("away_score"))))
    return states.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)


def accepted_states(states: DataFrame) -> DataFrame:
    """Valid states with the stored-play columns the features read."""
    return (validate_states(states).where("valid")
            .withColumn("score_margin", F.col("home_score") - F.col("away_score"))
            .withColumn("scoring_play", F.coalesce(F.col("scoring_play"), F.lit(False))))


def state_features(states: DataFrame) -> DataFrame:
    """The 12 features of each accepted game state."""
    return with_features(accepted_states(states)).select("request_id", *FEATURES)


def split_games(outcomes: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Stratified split by game: each label class sends
    ``max(1, round(n * test_size))`` games (halves to even) to test, those with
    the smallest ``md5('<seed>:<game_id>')``, ties by game id.

    Membership depends only on the ids and the seed, not on partitioning. The
    rank inside a class is a range-partitioned prefix count, so a class with
    millions of games is not ranked in one task.
    """
    keyed = outcomes.withColumn("_h", F.md5(F.concat(F.lit(f"{seed}:"), F.col("game_id"))))
    sizes = keyed.groupBy("label").agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_k", F.greatest(F.lit(1), F.bround(F.col("_n") * F.lit(float(test_size)), 0)))
    ranked = prefix_sum(keyed, ["label"], [F.col("_h"), F.col("game_id")], F.lit(1), "_rank")
    return ranked.join(F.broadcast(sizes), "label").select(
        "game_id", "label", (F.col("_rank") < F.col("_k")).alias("is_test"))


def split_sizes(frame: DataFrame, split: DataFrame) -> DataFrame:
    """Rows, games and home wins on each side; both sides always listed."""
    side = F.when(F.col("is_test"), F.lit("test")).otherwise(F.lit("train"))
    games = split.groupBy(side.alias("side")).agg(
        F.count(F.lit(1)).alias("games"), F.count_if(F.col("label") == 1).alias("home_wins"))
    rows = (frame.select("game_id").join(split.select("game_id", "is_test"), "game_id")
            .groupBy(side.alias("side")).agg(F.count(F.lit(1)).alias("rows")))
    sides = frame.sparkSession.createDataFrame([("train",), ("test",)], "side string")
    out = sides.join(rows, "side", "left").join(games, "side", "left")
    return out.select("side", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                for c in ("rows", "games", "home_wins")])


def training_checks(outcomes: DataFrame, split: DataFrame, min_games: int = 20) -> DataFrame:
    """One row saying whether training may start, and the first reason if not."""
    o = outcomes.agg(F.count(F.lit(1)).alias("games"),
                     F.count_distinct("label").alias("classes"))
    s = split.agg(
        F.count_distinct(F.when(~F.col("is_test"), F.col("label"))).alias("_train"),
        F.count_distinct(F.when(F.col("is_test"), F.col("label"))).alias("_test"))
    row = o.crossJoin(s)
    made = F.col("classes") >= 2
    reason = (F.when(F.col("games") < min_games, F.lit("too_few_games"))
              .when(F.col("classes") < 2, F.lit("one_class"))
              .when((F.col("train_classes") < 2) | (F.col("test_classes") < 2),
                    F.lit("split_missing_class")))
    return (row.withColumn("train_classes", F.when(made, F.col("_train")).otherwise(F.lit(0)))
            .withColumn("test_classes", F.when(made, F.col("_test")).otherwise(F.lit(0)))
            .select("games", "classes", F.col("train_classes").cast("bigint").alias("train_classes"),
                    F.col("test_classes").cast("bigint").alias("test_classes"),
                    reason.isNull().alias("passed"), reason.alias("reason")))


__all__ = ["eligible_plays", "eligibility_breakdown", "play_features",
           "training_frame", "game_outcomes", "validate_states", "accepted_states",
           "state_features", "split_games", "split_sizes", "training_checks"]
