"""Warehouse writes: nothing is lost when a warehouse is reopened or a write is
interrupted, and a merge reads only what it may change."""

import datetime as dt
import time

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from courtline.plans import training
from courtline.session import scratch_path
from courtline.sources.warehouse import OPEN_FILES, Warehouse, merge_rows


def _games(spark, ids, name="made up"):
    return spark.createDataFrame([(i, name) for i in ids], "game_id string, name string")


def _padded(wh, rows):
    """Rows with all columns of the games table."""
    have = set(rows.columns)
    return rows.select(*[F.col(f.name) if f.name in have else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in wh.read("games").schema])


@pytest.fixture
def stored(spark):
    wh = Warehouse(spark, scratch_path(spark, "wh"), buckets=8)
    wh.ensure_tables(("games",))
    wh.merge("games", _padded(wh, _games(spark, [f"g{i}" for i in range(30)])))
    return wh


def test_reopened_warehouse_keeps_its_buckets(spark, stored):
    with pytest.raises(ValueError, match="8 buckets"):
        Warehouse(spark, stored.root, buckets=256)
    again = Warehouse(spark, stored.root)
    assert again.buckets == 8
    again.merge("games", _padded(again, _games(spark, ["g1", "h1", "h2"], "new")))
    rows = {r.game_id: r.name for r in again.read("games").collect()}
    assert len(rows) == again.read("games").count() == 32
    assert rows["g1"] == rows["h1"] == "new" and rows["g2"] == "made up"


def test_interrupted_swap_is_finished_by_the_next_write(spark, stored, monkeypatch):
    table = stored.path("games")

    def broken(self, name, staging):
        """Fails with one bucket gone, as a stopped overwrite leaves it."""
        fs, bucket = self._fs(f"{table}/{next(n for n in self._names(staging) if '=' in n)}")
        fs.delete(bucket, True)
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(Warehouse, "_swap_in", broken)
        with pytest.raises(RuntimeError, match="stopped"):
            stored.merge("games", _padded(stored, _games(spark, ["g3"], "new")))
    assert stored.read("games").count() < 30
    again = Warehouse(spark, stored.root)
    again.ensure_tables(("games",))
    rows = {r.game_id: r.name for r in again.read("games").collect()}
    assert len(rows) == 30 and rows["g3"] == "new"
    later = Warehouse(spark, stored.root)  # what was applied is not applied again
    later.merge("games", _padded(later, _games(spark, ["g3"], "newer")))
    Warehouse(spark, stored.root).ensure_tables(("games",))
    assert stored.read("games").where("game_id = 'g3'").first().name == "newer"


def test_writes_after_a_failed_swap_are_kept(spark, stored, monkeypatch):
    def broken(self, name, staging):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(Warehouse, "_swap_in", broken)
        with pytest.raises(RuntimeError, match="stopped"):
            stored.merge("games", _padded(stored, _games(spark, ["g1", "g2", "h1"], "first")))
    # the same object goes on writing: the failed merge comes first, the later ones win
    stored.merge("games", _padded(stored, _games(spark, ["g1", "h2"], "second")))
    stored.append("games", _padded(stored, _games(spark, ["h3"], "third")))
    again = Warehouse(spark, stored.root)
    again.merge("games", _padded(again, _games(spark, ["g5"], "fourth")))
    rows = {r.game_id: r.name for r in again.read("games").collect()}
    assert len(rows) == again.read("games").count() == 33
    assert {i: rows[i] for i in ("g1", "g2", "g5", "h1", "h2", "h3")} == {
        "g1": "second", "g2": "first", "g5": "fourth", "h1": "first", "h2": "second", "h3": "third"}


def test_swap_copies_staged_rows_without_sorting_them(spark, stored, monkeypatch):
    files, write = [], DataFrameWriter.parquet

    def noted(self, path, *args, **kwargs):
        files.append((path, int(spark.conf.get(OPEN_FILES))))
        write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    stored.merge("games", _padded(stored, _games(spark, ["g1", "h1"], "new")))
    assert dict(files)[stored.path("games")] == stored.buckets
    assert int(spark.conf.get(OPEN_FILES)) == 0 and stored.read("games").count() == 31


def test_merge_moves_stored_rows_once(spark, stored):
    columns = "game_id string, play_id string, text string, bucket int"
    old = spark.createDataFrame([("g", "1", "old", 0), ("g", "2", "old", 0), ("g", None, "old", 0)], columns)
    new = spark.createDataFrame([("g", "2", "new", 0), ("g", None, "new", 0), ("h", "1", "new", 1)], columns)
    merged = merge_rows(old, new, ["game_id", "play_id"], ("bucket",))
    plan = merged.sortWithinPartitions("bucket")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
    assert sorted((r.game_id, r.play_id or "", r.text) for r in merged.collect()) == [
        ("g", "", "new"), ("g", "", "old"), ("g", "1", "old"), ("g", "2", "new"), ("h", "1", "new")]


def test_merge_prunes_the_scan(spark, stored):
    buckets = stored.buckets_of(_games(spark, ["g1"]))
    plan = stored.read("games", buckets)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan


def test_delete_empties_a_bucket(spark, stored):
    ids = [r.game_id for r in stored.read("games", [stored.buckets_of(_games(spark, ["g1"]))[0]]).collect()]
    stored.ensure_tables(("plays", "predictions"))
    stored.delete_games(_games(spark, ids))
    assert {r.game_id for r in stored.read("games").collect()} == {f"g{i}" for i in range(30)} - set(ids)


def test_written_times_do_not_depend_on_the_local_zone(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        df = spark.createDataFrame([(training._now(),)], "at timestamp").withColumn(
            "literal", F.lit(training._now()))
        seconds = df.select(F.unix_timestamp("at"), F.unix_timestamp("literal")).first()
        assert all(abs(s - time.time()) < 60 for s in seconds)
    finally:
        monkeypatch.undo()
        time.tzset()
