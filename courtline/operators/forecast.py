"""Chances of a home win before tip-off, from the form of both teams.

Each season is forecast by a model of earlier seasons only. The model (a linear
discriminant) needs nothing but counts, sums and products of its inputs for won and lost
games. These are added up once for each season, so the models of all seasons come out of
one pass over the games, however many seasons there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rest beyond these days makes no difference.
MOST_REST = 7
#: Games of average results that a team's form starts from, and games without any effect
#: of form that a model starts from.
PRIOR_FORM, PRIOR_GAMES = 2, 50
SIGNALS = ["rest", "wins", "margin"]


def form_signals(form: DataFrame) -> DataFrame:
    """(game_id, rest, wins, margin): how far the home team is ahead of the away team in
    days of rest and recent results. A side without earlier games counts as average."""
    games, known = F.col("recent_games"), F.col("recent_games") + PRIOR_FORM
    values = {
        "rest": F.least(F.coalesce("rest_days", F.lit(MOST_REST)), F.lit(MOST_REST)),
        "wins": games / known * (F.coalesce("recent_win_pct", F.lit(0.5)) - 0.5),
        "margin": games / known * F.coalesce("recent_margin", F.lit(0.0))}
    average = {"rest": MOST_REST, "wins": 0, "margin": 0}

    def side(name: str, home: bool) -> Column:
        value = F.max(F.when(F.col("is_home") == home, values[name]))
        return F.coalesce(value, F.lit(average[name])).cast("double")

    return form.groupBy("game_id").agg(*[(side(n, True) - side(n, False)).alias(n) for n in SIGNALS])


def _discriminant(sums: dict[bool, np.ndarray]) -> tuple[list[float], float] | None:
    """Weights and offset of the log-odds; None if all games ended alike."""
    width = len(SIGNALS)
    won, lost = sums[True], sums[False]
    games = won[0] + lost[0]
    if not won[0] or not lost[0]:
        return None
    means = [s[1:1 + width] / s[0] for s in (won, lost)]
    spread = sum(s[1 + width:].reshape(width, width) - s[0] * np.outer(m, m)
                 for s, m in zip((won, lost), means)) / games
    # a signal that never varies has no weight
    weights = np.linalg.pinv(spread, rcond=1e-9, hermitian=True) @ (means[0] - means[1])
    weights *= games / (games + PRIOR_GAMES)
    return weights.tolist(), float(np.log(won[0] / lost[0]) - weights @ (means[0] + means[1]) / 2)


def season_models(known: DataFrame, seasons: list[int], min_games: int) -> list[tuple]:
    """(season, training_games, weights, offset) for each of ``seasons``, learned from the
    games of ``known`` (season, home_won and the signals) in earlier seasons."""
    products = [F.sum(F.col(a) * F.col(b)) for a in SIGNALS for b in SIGNALS]
    totals = known.groupBy("season", "home_won").agg(F.array(
        F.count(F.lit(1)).cast("double"), *[F.sum(s) for s in SIGNALS], *products).alias("sums")).collect()
    totals.sort(key=lambda r: r["season"])
    sums = {won: np.zeros(1 + len(SIGNALS) + len(SIGNALS) ** 2) for won in (True, False)}
    models, done = [], 0
    for season in sorted(seasons):
        while done < len(totals) and totals[done]["season"] < season:
            sums[totals[done]["home_won"]] += np.array(totals[done]["sums"])
            done += 1
        games = int(sums[True][0] + sums[False][0])
        model = _discriminant(sums) if games >= min_games else None
        models.append((season, games, *(model or (None, None))))
    return models


def forecast_games(gws: DataFrame, seasons: DataFrame, form: DataFrame, min_games: int = 20) -> DataFrame:
    """The chance of a home win for every dated game between two named teams, played or not.

    ``gws`` are games with their final scores, ``seasons`` (game_id, season) and ``form``
    each team's form before each game. A season is forecast from the games with a final
    score in earlier seasons; its chances are NULL if there are fewer than ``min_games`` of
    them or all ended alike.
    """
    spark = gws.sparkSession
    games = (gws.select("game_id", "game_date", "home_team_abbrev", "away_team_abbrev",
                        (F.col("home_score_final") > F.col("away_score_final")).alias("home_won"))
             .join(seasons, "game_id").join(form_signals(form), "game_id", "left")
             .fillna(0.0, SIGNALS))
    # one row for each season
    wanted = [r["season"] for r in seasons.select("season").distinct().collect()]
    models = spark.createDataFrame(
        season_models(games.where(F.col("home_won").isNotNull()), wanted, min_games),
        "season int, training_games long, _weights array<double>, _offset double")
    odds = sum((F.col("_weights")[i] * F.col(s) for i, s in enumerate(SIGNALS)), F.col("_offset"))
    named = F.col("home_team_abbrev").isNotNull() & F.col("away_team_abbrev").isNotNull()
    return games.where(named).join(F.broadcast(models), "season").select(
        "game_id", "game_date", "home_team_abbrev", "away_team_abbrev", "season", "training_games",
        (1 / (1 + F.exp(-odds))).alias("home_win_probability"), "home_won")
