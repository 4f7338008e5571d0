"""Jobs with parameters: date ranges, explicit ids, the today fallback, one game."""

import datetime as dt

from pyspark.sql import functions as F

from courtline.operators import reports as r
from courtline.plans import feed as P
from courtline.plans import reports as R
from courtline.sources import feed
from courtline.sources.tables import Tables


def _board_days(spark, base):
    rows = Tables(spark, base).scoreboards.select("game_day", "payload").collect()
    return sorted({x["game_day"] for x in rows})


def test_backfill_days(spark):
    days = [x["game_day"] for x in feed.backfill_days(spark, "2025-10-30", "2025-11-02").collect()]
    assert days == [dt.date(2025, 10, 30), dt.date(2025, 10, 31), dt.date(2025, 11, 1),
                    dt.date(2025, 11, 2)]
    assert feed.backfill_days(spark, "2025-11-02", "2025-11-01").count() == 0
    assert feed.backfill_days(spark, "2025-11-02").count() == 1


def test_worklist_explicit_ids_and_days(spark, mid_dir):
    day = _board_days(spark, mid_dir)[0]
    iso = f"{day[:4]}-{day[4:6]}-{day[6:]}"
    tb = Tables(spark, mid_dir)
    listed = {x["event_id"] for x in feed.scoreboard_event_ids(tb.scoreboards)
              .where(F.col("game_day") == day).collect()}
    got = P.event_worklist(spark, mid_dir, ["zz-explicit", "aa-explicit"], iso, iso).collect()
    ids = [x["event_id"] for x in sorted(got, key=lambda x: x["position"])]
    assert ids == sorted(listed | {"zz-explicit", "aa-explicit"})


def test_worklist_falls_back_to_today(spark, mid_dir):
    day = _board_days(spark, mid_dir)[-1]
    today = dt.date(int(day[:4]), int(day[4:6]), int(day[6:]))
    tb = Tables(spark, mid_dir)
    empty_days = feed.backfill_days(spark, "1990-01-01")
    got = feed.event_worklist(tb.scoreboards, [], empty_days, today).collect()
    listed = {x["event_id"] for x in feed.scoreboard_event_ids(tb.scoreboards)
              .where(F.col("game_day") == day).collect()}
    assert {x["event_id"] for x in got} == listed
    # explicit ids suppress the fallback
    got = feed.event_worklist(tb.scoreboards, ["x"], empty_days, today).collect()
    assert [x["event_id"] for x in got] == ["x"]


def test_run_source_text(spark):
    days = feed.backfill_days(spark, "2025-11-01", "2025-11-02")
    assert feed.run_source(days).first()["source"] == "2025-11-01,2025-11-02"
    assert feed.run_source(days.where("false")).first()["source"] == "event_ids"


def test_missing_days_in_range(spark, mid_dir):
    day = _board_days(spark, mid_dir)[0]
    iso = f"{day[:4]}-{day[4:6]}-{day[6:]}"
    start = dt.date.fromisoformat(iso) - dt.timedelta(days=2)
    got = {x["game_day"]: x["bad_fetches"] for x in P.missing_scoreboard_days(
        spark, mid_dir, start.isoformat(), iso).collect()}
    assert dt.date.fromisoformat(iso) not in got or got[dt.date.fromisoformat(iso)] >= 0
    assert start in got and got[start] == 0


def test_game_detail_for_one_game(spark, mid_dir):
    gid = Tables(spark, mid_dir).games.orderBy("game_id").first()["game_id"]
    row = R.game_detail(spark, mid_dir, gid).collect()
    assert len(row) == 1 and row[0]["game_id"] == gid
    assert R.game_detail(spark, mid_dir, "not-a-game").count() == 0
    plays = R.game_detail_plays(spark, mid_dir, gid).collect()
    keys = [(x["sequence_number"], x["play_id"]) for x in plays]
    assert keys == sorted(keys) and all(x["game_id"] == gid for x in plays)
    if row[0]["total_plays"] is not None:
        assert row[0]["total_plays"] == len(plays)


def test_filters(spark, mid_dir):
    tb = Tables(spark, mid_dir)
    gws = R.games_with_stats(spark, mid_dir)
    team = tb.games.where("home_team_abbrev IS NOT NULL").first()["home_team_abbrev"]
    picked = r.filter_games(gws, tb.games, team=team).collect()
    assert picked and all(team in (x["home_team_abbrev"], x["away_team_abbrev"]) for x in picked)
    swing = r.filter_games(gws, tb.games, min_swing=50).collect()
    assert all(x["win_probability_swing"] >= 0.5 for x in swing)
    month = picked[0]["month"]
    if month:
        assert all(x["month"] == month for x in r.filter_games(gws, tb.games, month=month).collect())
