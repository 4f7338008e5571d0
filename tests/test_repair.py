"""Filled scores and clocks against a plain loop, also where a game has many blocks."""

import random

import pytest

from courtline.operators.repair import repair_plays
from courtline.operators.sql import reference_sql
from courtline.plans import feed
from tests.compare import assert_same

SCHEMA = ("game_id string, play_id string, sequence_number int, period int, clock_display string, "
          "seconds_remaining int, home_score int, away_score int, score_margin int")


def test_scores_equal_a_plain_loop(spark):
    draw, rows, want = random.Random(6), [], {}
    for game in ("a", "b"):
        scores = [draw.choice([None, None, i // 25]) for i in range(600)]
        for i, score in enumerate(scores):
            before = next((s for s in reversed(scores[:i]) if s is not None), None)
            after = next((s for s in scores[i + 1:] if s is not None), None)
            want[game, f"p{i:03}"] = score if score is not None else before if before == after else None
            # two plays share a sequence number
            rows.append((game, f"p{i:03}", i // 2, 1, "1:00", 9, score, 0, None))
    found = repair_plays(spark.createDataFrame(rows, SCHEMA), block_plays=16).collect()
    assert {(r["game_id"], r["play_id"]): r["home_score"] for r in found} == want
    assert all(r["score_margin"] == r["home_score"] and r["usable"] == (r["home_score"] is not None)
               for r in found)


def test_clocks(spark):
    clocks = {"45.2": 45, "0:45.2": 45, "1:05": 65, " 7 ": 7, "45.": None, "-1:05": None, "1:2:3": None,
              "": None, None: None, "99999999999999999999": None, "x": None}
    rows = [("g", str(i), i, 4, clock, None, 1, 0, 1) for i, clock in enumerate(clocks)]
    rows += [("g", "early", 90, 1, "2:00", None, 1, 0, 1), ("g", "no period", 91, None, "2:00", None, 1, 0, 1),
             ("g", "known", 92, 4, "2:00", 5, 1, 0, 1)]
    found = {r["play_id"]: r for r in repair_plays(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [found[str(i)]["seconds_remaining"] for i in range(len(clocks))] == list(clocks.values())
    assert found["early"]["seconds_remaining"] == 3 * 720 + 120 and found["early"]["repaired"]
    assert not found["no period"]["usable"] and not found["known"]["repaired"]


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_stored_plays_match_reference_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(feed.repair_plays(spark, base), base, reference_sql("repair_plays"))
