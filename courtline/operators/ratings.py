"""Team ratings: average margins corrected for the strength of the opponents.

The ratings solve one linear equation for each team, in which only its opponents occur.
Games are first added up to one row for each pair of teams. The conjugate gradient method
then needs nothing but products of this sparse table with a column of ratings: a join and
a sum. Only two numbers a step come to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.operators.graph import linked_groups
from courtline.session import checkpoint_root

#: The solver stops when the squared error of the equations has shrunk this much.
SHRUNK = 1e-24
MOST_STEPS = 10_000


def _opponents_sum(pairs: DataFrame, values: DataFrame, value: str) -> DataFrame:
    """(team, _near): ``value`` of each team's opponents, added up once for each game."""
    near = values.select(F.col("team").alias("opponent"), F.col(value).alias("_value"))
    return pairs.join(near, "opponent").groupBy("team").agg(
        F.sum(F.col("games") * F.col("_value")).alias("_near"))


def solve_ratings(pairs: DataFrame, teams: DataFrame) -> DataFrame:
    """(team, rating) with games * rating - sum of the opponents' ratings = margin.

    ``pairs`` are (team, opponent, games) in both directions, ``teams`` (team, games,
    margin). The equations leave each linked group's mean open; it is not settled here.
    """
    checkpoint_root(pairs.sparkSession)
    zero = F.lit(0.0)
    state = teams.select("team", "games", zero.alias("rating"), F.col("margin").cast("double").alias("left"),
                         zero.alias("way"), zero.alias("way_out"))
    first = size = step = None
    for _ in range(MOST_STEPS):
        state = state.withColumn("next", F.col("left") / F.col("games"))
        state = (state.join(_opponents_sum(pairs, state, "next"), "team")
                 .withColumn("out", F.col("games") * F.col("next") - F.col("_near")).drop("_near")).checkpoint()
        new, along = state.agg(F.sum(F.col("left") * F.col("next")), F.sum(F.col("next") * F.col("out"))).first()
        first = new if first is None else first
        if not new or new <= SHRUNK * first:
            return state.select("team", "rating")
        keep = new / size if size else 0.0
        step = new / (along - keep * new / step if step else along)
        size = new
        state = state.withColumns({"way": F.col("next") + keep * F.col("way"),
                                   "way_out": F.col("out") + keep * F.col("way_out")}).select(
            "team", "games", (F.col("rating") + step * F.col("way")).alias("rating"),
            (F.col("left") - step * F.col("way_out")).alias("left"), "way", "way_out")
    raise RuntimeError(f"the ratings did not settle in {MOST_STEPS} steps")


def team_ratings(tg: DataFrame) -> DataFrame:
    """Each team's games, average margin, schedule strength (its opponents' mean rating,
    once for each game), rating (the sum of both) and the number of teams it is linked
    with by games, itself included. Ratings of a linked group average 0; only they compare.

    Games without a final score or an opponent don't count.
    """
    margin = F.col("points_for") - F.col("points_allowed")
    checkpoint_root(tg.sparkSession)
    pairs = (tg.where(margin.isNotNull() & (F.col("team") != F.col("opponent")))
             .groupBy("team", "opponent").agg(F.count(F.lit(1)).alias("games"), F.sum(margin).alias("margin"))
             ).checkpoint()
    teams = pairs.groupBy("team").agg(F.sum("games").alias("games"), F.sum("margin").alias("margin"))
    groups = linked_groups(pairs.select(F.col("team").alias("a"), F.col("opponent").alias("b")))
    rated = solve_ratings(pairs, teams).join(groups.withColumnRenamed("id", "team"), "team")
    middle = rated.groupBy("component").agg(F.avg("rating").alias("_middle"),
                                            F.count(F.lit(1)).alias("linked_teams"))
    rated = rated.join(middle, "component").select(
        "team", (F.col("rating") - F.col("_middle")).alias("rating"), "linked_teams").checkpoint()
    return (teams.join(rated, "team").join(_opponents_sum(pairs, rated, "rating"), "team").select(
        "team", "games", (F.col("margin") / F.col("games")).alias("avg_margin"),
        (F.col("_near") / F.col("games")).alias("schedule_strength"), "rating", "linked_teams"))
