"""Shards: nothing lost, equal counts, seeded uniform order."""

from collections import Counter

from pyspark.sql import functions as F

from courtline.llm.sharding import _numbered_copies, _placed, shuffled_shards
from courtline.session import scratch_path


def _shards(spark, df, shards, **options):
    return shuffled_shards(df, scratch_path(spark, "test-shards"), shards, **options).collect()


def test_all_rows_in_equal_shards(spark, make, odd_texts):
    df = make(odd_texts + [str(i) for i in range(490)])
    df = df.unionByName(df.where("doc_id = 3"))  # a repeated row
    rows = _shards(spark, df, 7, bucket_bytes=4000)
    assert sorted(map(repr, (r[:6] for r in rows))) == sorted(map(repr, (tuple(r) for r in df.collect())))
    counts = Counter(r._shard for r in rows)
    assert set(counts) == set(range(7)) and max(counts.values()) - min(counts.values()) <= 1
    for shard, count in counts.items():
        assert sorted(r._slot for r in rows if r._shard == shard) == list(range(count))


def test_order_follows_the_seed_only(spark, make):
    df = make([str(i) for i in range(2000)])
    def order(frame, seed):
        rows = _shards(spark, frame, 4, seed=seed, bucket_bytes=20_000)
        return [r.doc_id for r in sorted(rows, key=lambda r: (r._shard, r._slot))]
    first = order(df, 1)
    assert first == order(df.repartition(5), 1) != order(df, 2)
    # far from sorted: the first shard holds ids of all quarters alike
    quarters = Counter(i // 500 for i in first[:500])
    assert min(quarters.values()) > 80


def test_fewer_rows_than_shards_and_none(spark, make):
    assert sorted(r._shard for r in _shards(spark, make(["a", None, "c"]), 16)) == [0, 1, 2]
    assert _shards(spark, make([]), 16) == []


def test_texts_are_shuffled_once(make):
    placed = _placed(make([str(i) for i in range(50)]), 4, 0, "doc_id", "text", 1000)
    plan = placed._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("REPARTITION_BY_NUM") == 1


def test_copies_and_shared_keys_are_spread(spark, make):
    # half of all rows are one row, and a quarter share a null key
    df = make(["same"] + [f"text {i}" for i in range(500)])
    df = df.unionByName(df.where("doc_id = 0").crossJoin(spark.range(1000).toDF("n")).select(*df.columns))
    df = df.withColumn("doc_id", F.when(F.col("doc_id") < 250, F.col("doc_id")))
    rows = _shards(spark, df, 8, bucket_bytes=4000)
    assert len(rows) == 1501
    copies = Counter(r._shard for r in rows if r.text == "same")
    assert min(copies.values()) > 80
    marked = df.select(F.xxhash64("text").alias("_mark"), F.lit(0).cast("long").alias("_copy"))
    spread = _numbered_copies(marked).groupBy("_mark", "_copy").count()
    assert spread.agg(F.max("count")).first()[0] == 1
