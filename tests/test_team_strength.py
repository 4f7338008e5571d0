"""Ratings and form of made-up teams against a dense solution and a plain loop."""

import datetime as dt
import random

import numpy as np
import pytest

from courtline.operators import graph
from courtline.operators.ratings import team_ratings

SIDES = ("game_id string, is_home boolean, team string, opponent string, points_for int, "
         "points_allowed int, abs_final_margin int")


def sides(spark, games):
    """Both sides of (home, away, home points, away points)."""
    rows = []
    for i, (home, away, hp, ap) in enumerate(games):
        gap = abs(hp - ap) if None not in (hp, ap) else None
        rows += [(f"g{i:04}", True, home, away, hp, ap, gap), (f"g{i:04}", False, away, home, ap, hp, gap)]
    return spark.createDataFrame(rows, SIDES)


def dense(games):
    """Ratings by the pseudo-inverse, which gives each linked group a mean of 0."""
    games = [g for g in games if None not in g and g[0] != g[1]]
    names = sorted({t for g in games for t in g[:2]})
    matrix, right = np.zeros((len(names), len(names))), np.zeros(len(names))
    for home, away, hp, ap in games:
        i, j = names.index(home), names.index(away)
        matrix[[i, j], [i, j]] += 1
        matrix[[i, j], [j, i]] -= 1
        right[i] += hp - ap
        right[j] += ap - hp
    return dict(zip(names, np.linalg.pinv(matrix) @ right))


def test_ratings_equal_a_dense_solution(spark):
    draw = random.Random(2)

    def score():
        return draw.randint(80, 130)

    # two groups, one of them a chain; repeated pairings, unscored games, a team against itself
    games = [(f"a{draw.randrange(12)}", f"a{draw.randrange(12)}", score(), score()) for _ in range(60)]
    games += [(f"b{i}", f"b{i + 1}", score(), score()) for i in range(15)]
    games += [("a1", "b1", None, None), ("lone", None, score(), score()), ("c", "d", 110, 100)]
    want = dense(games)
    rows = {r["team"]: r for r in team_ratings(sides(spark, games)).collect()}
    assert set(rows) == set(want)
    for team, row in rows.items():
        assert row["rating"] == pytest.approx(want[team], abs=1e-6)
        assert row["rating"] == pytest.approx(row["avg_margin"] + row["schedule_strength"], abs=1e-6)
    assert (rows["c"]["rating"], rows["d"]["rating"]) == pytest.approx((5, -5))
    assert rows["c"]["linked_teams"] == 2 and rows["b3"]["linked_teams"] == 16


def test_groups_around_a_hot_node(spark, monkeypatch):
    monkeypatch.setattr(graph, "TASK_ROWS", 0)  # as in a table too large for one task
    edges = [(0, i) for i in range(1, 1500)] + [(i, i + 1) for i in range(2000, 2020)]
    found = graph.linked_groups(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["id"]: r["component"] for r in found} == {
        **dict.fromkeys(range(1500), 0), **dict.fromkeys(range(2000, 2021), 2000)}


def test_no_games_give_no_ratings(spark):
    assert team_ratings(sides(spark, [("a", "b", None, 3)])).collect() == []
