"""Properties checked on generated inputs against brute-force Python."""

import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courtline.operators import features as fe
from courtline.operators.ranking import kth_smallest, prefix_sum
from courtline.session import scratch_path
from courtline.sources.warehouse import Warehouse, merge_rows

SLOW = settings(max_examples=6, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])

groups = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-50, 50),
                            st.integers(0, 5)), min_size=1, max_size=60)


@SLOW
@given(groups, st.integers(1, 7))
def test_prefix_sum_matches_brute_force(spark, rows, parts):
    # one group holding most rows: the skewed case the helper exists for
    rows = rows + [("a", 1000 + i, 1) for i in range(40)]
    df = spark.createDataFrame(rows, "g string, v int, w int").groupBy("g", "v").agg(
        F.sum("w").alias("w"))
    out = prefix_sum(df, ["g"], [F.col("v")], "w", "before", num_partitions=parts).collect()
    totals = {}
    for g, v, w in rows:
        totals[(g, v)] = totals.get((g, v), 0) + w
    for r in out:
        expected = sum(w for (g, v), w in totals.items() if g == r["g"] and v < r["v"])
        assert r["before"] == expected
    assert len(out) == len(totals)


@SLOW
@given(st.lists(st.floats(0, 1000, allow_nan=False), min_size=1, max_size=80),
       st.floats(0, 1))
def test_kth_smallest_matches_sorted_list(spark, values, q):
    df = spark.createDataFrame([("r", v) for v in values], "run string, x double")
    idx = round((len(values) - 1) * q)
    targets = spark.createDataFrame([("r", idx)], "run string, idx long")
    got = kth_smallest(df, ["run"], "x", targets, "idx", "value").collect()
    assert len(got) == 1 and got[0]["value"] == sorted(values)[idx]


@SLOW
@given(st.integers(1, 60), st.integers(0, 60), st.sampled_from([0.2, 0.5, 0.1]),
       st.integers(1, 9))
def test_split_counts_and_partition_independence(spark, wins, losses, test_size, parts):
    games = [(f"g{i}", 1) for i in range(wins)] + [(f"h{i}", 0) for i in range(losses)]
    random.Random(wins * 100 + losses).shuffle(games)
    a = spark.createDataFrame(games, "game_id string, label int")
    b = a.repartition(parts)
    sa = {r["game_id"]: (r["label"], r["is_test"]) for r in fe.split_games(a, test_size).collect()}
    sb = {r["game_id"]: (r["label"], r["is_test"]) for r in fe.split_games(b, test_size).collect()}
    assert sa == sb and set(sa) == {g for g, _ in games}
    for label, n in ((1, wins), (0, losses)):
        if n:
            k = max(1, round(n * test_size))
            assert sum(1 for lab, t in sa.values() if lab == label and t) == k


def test_merge_rows_is_idempotent(spark):
    old = spark.createDataFrame([("g1", 1), ("g2", 2)], "game_id string, v int")
    new = spark.createDataFrame([("g2", 20), ("g3", 30)], "game_id string, v int")
    once = merge_rows(old, new, ["game_id"])
    twice = merge_rows(once, new, ["game_id"])
    assert sorted(once.collect()) == sorted(twice.collect()) == sorted(
        [("g1", 1), ("g2", 20), ("g3", 30)])


def test_delete_games_cascades(spark, mid_dir):
    wh = Warehouse(spark, scratch_path(spark, "wh"))
    from courtline.sources.tables import Tables
    tb = Tables(spark, mid_dir)
    for name in ("games", "plays", "predictions"):
        wh.load(name, getattr(tb, name))
    victim = tb.predictions.select("game_id").first()["game_id"]
    counts = {n: wh.read(n).count() for n in ("games", "plays", "predictions")}
    gone = {n: wh.read(n).where(F.col("game_id") == victim).count()
            for n in ("games", "plays", "predictions")}
    wh.delete_games(spark.createDataFrame([(victim,), (victim,), ("not-stored",)], "game_id string"))
    for n in counts:
        assert wh.read(n).count() == counts[n] - gone[n]
        assert wh.read(n).where(F.col("game_id") == victim).count() == 0


def _brute_lead_changes(margins, through_ties):
    signs = [(m > 0) - (m < 0) for m in margins if m is not None and (m != 0 or not through_ties)]
    return sum(1 for a, b in zip(signs, signs[1:]) if a * b < 0)


@SLOW
@given(st.lists(st.lists(st.one_of(st.none(), st.integers(-3, 3)), min_size=1, max_size=40),
                min_size=1, max_size=4),
       st.booleans(), st.integers(1, 12))
def test_segmented_lead_changes_match_brute_force(spark, games, through_ties, parts):
    from courtline.operators.games import lead_change_counts
    rows = [(f"g{gi}", seq + 1, f"p{seq:03d}", m) for gi, ms in enumerate(games)
            for seq, m in enumerate(ms)]
    # one game dominating the input, spread over many slices
    rows += [("hot", i + 1, f"p{i:05d}", (-1) ** (i // 3)) for i in range(300)]
    df = spark.createDataFrame(rows, "game_id string, sequence_number int, play_id string, "
                                     "score_margin int")
    got = {r["game_id"]: r["lead_changes"]
           for r in lead_change_counts(df, through_ties, block_plays=parts).collect()}
    for gi, ms in enumerate(games):
        assert got[f"g{gi}"] == _brute_lead_changes(ms, through_ties)
    assert got["hot"] == _brute_lead_changes([(-1) ** (i // 3) for i in range(300)], through_ties)


def test_legacy_play_table_is_moved_aside(spark):
    wh = Warehouse(spark, scratch_path(spark, "wh-legacy"))
    # a play table from an older layout: no play_id or sequence_number
    spark.createDataFrame([("g1", "made up")], "game_id string, text string").write.parquet(
        wh.path("plays"))
    created = wh.ensure_tables(("plays",), now=dt.datetime(2026, 1, 2, 3, 4, 5))
    assert created == ["plays"]
    assert wh.exists("play_by_play_legacy_20260102030405")
    assert wh.read("plays").count() == 0
    assert "play_id" in wh.read("plays").columns


def test_distinct_counts_within_five_percent(spark, mid_dir):
    from courtline.operators.reports import distinct_counts_approx
    from courtline.sources.tables import Tables
    tb = Tables(spark, mid_dir)
    est = distinct_counts_approx(tb.plays, tb.predictions).first()
    exact = (tb.plays.select("game_id").distinct().count(),
             tb.predictions.select("game_id", "play_id").distinct().count(),
             tb.predictions.select("model_path").distinct().count())
    for e, x in zip((est["games_with_plays"], est["scored_plays"], est["models"]), exact):
        assert abs(e - x) <= 0.05 * x


@SLOW
@given(st.lists(st.tuples(st.sampled_from(["x", "y", None]), st.integers(-5, 5)),
                min_size=1, max_size=80), st.integers(1, 9))
def test_positions_match_sorted_order(spark, rows, parts):
    from pyspark.sql import Window
    from courtline.operators.common import with_position
    keyed = [(a, b, i) for i, (a, b) in enumerate(rows)]
    df = spark.createDataFrame(keyed, "a string, b int, k int").repartition(parts)
    order = [F.col("a").desc_nulls_last(), F.col("b").asc(), F.col("k").asc()]
    got = {r["k"]: r["position"] for r in with_position(df, order).collect()}
    want = {r["k"]: r["p"] for r in df.withColumn(
        "p", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want
