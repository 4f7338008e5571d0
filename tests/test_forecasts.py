"""Similar games and forecasts of made-up games against plain loops."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from courtline.operators.forecast import forecast_games
from courtline.operators.similar_games import similar_games
from courtline.operators.sql import reference_sql
from courtline.plans import reports
from tests.compare import assert_same

PLAYS = "game_id string, play_id string, sequence_number int, period int, seconds_remaining int, score_margin int"


def made_up_plays(draw, games):
    """Random walks of the margin; some games repeat another one, some end early."""
    rows = []
    for g in range(games):
        walk = random.Random(draw.randrange(games // 2))
        margin, last = 0, 3 if g % 17 == 0 else 5
        for i in range(40):
            margin += walk.randint(-4, 4)
            left = 2880 - i * 80
            period = min(last, 1 + i // 9)
            rows.append((f"g{g}", f"p{i}", i // 2, period, max(left, 0), margin))
    return rows


def plain_courses(rows):
    courses = {}
    for game in {r[0] for r in rows if r[3] == 4}:
        plays = sorted((r[2], r[1], r[4], r[5]) for r in rows if r[0] == game and 1 <= r[3] <= 4)
        courses[game] = [([0] + [p[3] for p in plays if p[2] >= 2880 - 60 * m])[-1] for m in range(1, 49)]
    return courses


@pytest.mark.parametrize("block_games", [3, 16, 1000])
def test_similar_games_equal_a_plain_loop(spark, block_games):
    rows = made_up_plays(random.Random(5), 60)
    courses = plain_courses(rows)
    want = {}
    for game, course in courses.items():
        near = sorted((sum(abs(a - b) for a, b in zip(course, other)), name)
                      for name, other in courses.items() if name != game)
        want |= {(game, i + 1): (name, apart / 48) for i, (apart, name) in enumerate(near[:5])}
    found = similar_games(spark.createDataFrame(rows, PLAYS), block_games=block_games).collect()
    assert {(r["game_id"], r["position"]): (r["similar_game_id"], r["distance"]) for r in found} == want
    assert len(found) == len(want)


def test_few_games_have_few_similar_ones(spark):
    rows = [(g, "p", 1, 4, 60, 3) for g in "abc"] + [("d", "p", 1, 3, 900, 3)]
    found = similar_games(spark.createDataFrame(rows, PLAYS)).collect()
    assert sorted((r["game_id"], r["position"], r["similar_game_id"]) for r in found) == [
        ("a", 1, "b"), ("a", 2, "c"), ("b", 1, "a"), ("b", 2, "c"), ("c", 1, "a"), ("c", 2, "b")]
    assert similar_games(spark.createDataFrame([], PLAYS)).collect() == []


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_stored_similar_games_match_reference_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(reports.similar_games(spark, base), base, reference_sql("similar_games"))


def made_up_seasons(spark, later_wins=None):
    """Three seasons in which the team in better form wins most games."""
    draw = random.Random(8)
    games, form = [], []
    for i in range(1500):
        season, game = 2020 + i // 500, f"g{i}"
        home, away = draw.uniform(-10, 10), draw.uniform(-10, 10)
        won = home - away + draw.gauss(2, 6) > 0
        if season == 2022 and later_wins is not None:
            won = later_wins
        played = i % 10 > 0
        games.append((game, dt.datetime(season, 1, 1), "h", "a" if i % 50 else None,
                      100 + won if played else None, 100 if played else None, season))
        form += [(game, side, 2, 10, 0.5 + m / 20, m) for side, m in ((True, home), (False, away))]
    games = spark.createDataFrame(
        games, "game_id string, game_date timestamp, home_team_abbrev string, away_team_abbrev string, "
               "home_score_final int, away_score_final int, season int")
    form = spark.createDataFrame(form, "game_id string, is_home boolean, rest_days int, recent_games int, "
                                       "recent_win_pct double, recent_margin double")
    return forecast_games(games.drop("season"), games.select("game_id", "season"), form)


def test_forecasts_learn_from_earlier_seasons_only(spark):
    found = made_up_seasons(spark).cache()
    sizes = {(r["season"], r["training_games"]): r["n"] for r in found.groupBy("season", "training_games")
             .agg(F.count("*").alias("n")).collect()}
    assert sizes == {(2020, 0): 490, (2021, 450): 490, (2022, 900): 490}
    assert found.where("season = 2020 AND home_win_probability IS NOT NULL").count() == 0
    assert found.where("season > 2020 AND home_win_probability IS NULL").count() == 0
    error, share = found.where("season > 2020 AND home_won IS NOT NULL").agg(
        F.avg((F.col("home_win_probability") - F.col("home_won").cast("int")) ** 2),
        F.avg(F.col("home_won").cast("int"))).first()
    assert error < 0.6 * share * (1 - share)
    other = made_up_seasons(spark, later_wins=False)
    changed = found.join(other.select("game_id", F.col("home_win_probability").alias("p")), "game_id")
    assert changed.where(F.abs(F.col("p") - F.col("home_win_probability")) > 1e-9).count() == 0


def test_stored_games_have_forecasts(spark, mid_dir):
    found = reports.forecast_games(spark, mid_dir).collect()
    assert len({r["game_id"] for r in found}) == len(found) > 0
    for row in found:
        assert (row["home_win_probability"] is None) == (row["training_games"] < 20)
        assert row["home_win_probability"] is None or 0 < row["home_win_probability"] < 1
