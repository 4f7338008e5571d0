"""Shuffle a table uniformly and cut it into equal shards, in two passes.

Pass one scatters the rows by a seeded hash into buckets small enough for one
task's memory. Pass two shuffles each bucket on its own (``shuffle`` is a seeded
Fisher-Yates permutation) and numbers it behind the buckets before it. The
numbering is one uniform permutation of the table, cut into shards whose row
counts differ by one at most, and written shard by shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.session import checkpoint_root, scratch_path

#: Text bytes meant for one bucket; a task holds one bucket at a time.
BUCKET_BYTES = 16 << 20
#: Copies of a row that are more than one part in so many of all rows are spread.
COPY_PARTS = 1000


def bucket_count(df: DataFrame, size: Column, bucket_bytes: int = BUCKET_BYTES) -> int:
    """Buckets that hold about ``bucket_bytes`` each, from one pass over the sizes."""
    total = df.agg(F.sum(size)).first()[0] or 0
    return int(total // bucket_bytes) + 1


def _numbered_copies(marked: DataFrame, parts: int = COPY_PARTS) -> DataFrame:
    """``marked`` with different ``_copy`` numbers where more than one part in ``parts``
    of all rows has the same ``_mark``: they would fill one bucket."""
    sizes = marked.groupBy("_mark").agg(F.count(F.lit(1)).alias("_n"))
    rows = marked.count()
    many = [r["_mark"] for r in sizes.where((F.col("_n") > rows / parts) & (F.col("_n") > 1)).collect()]
    if not many:
        return marked
    checkpoint_root(marked.sparkSession)
    # the numbers are stored: a repeated task must not deal its copies out anew
    copies = marked.where(F.col("_mark").isin(many)).withColumn(
        "_copy", F.monotonically_increasing_id()).checkpoint()
    return marked.where(~F.col("_mark").isin(many)).unionByName(copies)


def _placed(df: DataFrame, shards: int, seed: int, key: str, text: str, bucket_bytes: int) -> DataFrame:
    """``df`` with the shard and slot of every row; the texts are shuffled once."""
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns if c not in ("_shard", "_slot")])
    buckets = bucket_count(df, F.octet_length(F.coalesce(F.col(text), F.lit(""))) + 64,
                           bucket_bytes)
    marked = df.select(row.alias("_row"), F.col(key).alias("_key"),
                       F.xxhash64(F.lit(seed), F.col(key), F.col(text)).alias("_mark"),
                       F.lit(0).cast("long").alias("_copy"))
    spread = _numbered_copies(marked)
    scattered = spread.withColumn(
        "_bucket", F.pmod(F.xxhash64("_mark", "_copy"), F.lit(buckets)).cast("int"))
    counts = scattered.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        F.sum("_n").over(Window.partitionBy()).alias("_rows"))

    # each bucket's offset travels with its rows, as one row without ``_row``: joined to the
    # shuffled buckets instead, it would send all texts over the network once more
    together = scattered.unionByName(offsets, allowMissingColumns=True)
    # sorted, so that a permutation meets the same rows whenever a task is repeated
    placed = (together.repartitionById(buckets, "_bucket")
              .sortWithinPartitions("_bucket", "_key", "_mark", "_copy")
              .groupBy("_bucket").agg(F.max("_before").alias("_before"), F.max("_rows").alias("_rows"),
                                      F.shuffle(F.collect_list("_row"), seed).alias("_all"))
              .select("_before", "_rows", F.posexplode("_all").alias("_pos", "_row")))
    position, base = F.col("_before") + F.col("_pos"), F.expr(f"_rows div {shards}")
    longer = F.expr(f"_rows % {shards}")  # so many shards have one row more
    cut = longer * (base + 1)
    first = position < cut
    return placed.select(
        "_row.*",
        F.when(first, F.floor(position / (base + 1)))
        .otherwise(longer + F.floor((position - cut) / F.greatest(base, F.lit(1))))
        .cast("int").alias("_shard"),
        F.when(first, position % (base + 1))
        .otherwise((position - cut) % F.greatest(base, F.lit(1))).alias("_slot"))


def shuffled_shards(df: DataFrame, path: str, shards: int, seed: int = 0,
                    key: str = "doc_id", text: str = "text",
                    bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write all rows of ``df`` in shuffled order below ``path``, one folder per
    ``_shard``, and return them with ``_shard`` (int) and ``_slot`` (long, 0, 1, ...
    without gaps in each shard).

    Rows keep all their columns and values, nulls included; equal rows are
    shuffled like different ones, and columns that already have these two names
    are replaced. ``path`` must not exist yet. The seed, the keys and the texts decide
    the result, not how the input is partitioned; only rows that share key and text may
    trade places.
    """
    placed = _placed(df, shards, seed, key, text, bucket_bytes)
    placed.write.partitionBy("_shard").parquet(path)
    return df.sparkSession.read.schema(placed.schema).parquet(path)


def sharded_documents(spark: SparkSession, base_dir: str, shards: int = 16) -> DataFrame:
    """All documents in equal shards, described without their texts: doc_id, size
    (UTF-8 bytes and one), text_crc32, law ("rows": shard counts differ by one at
    most), shard, slot and grown_shard (null: another shard count moves any row)."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    stored = shuffled_shards(documents, scratch_path(spark, "shards"), shards)
    content = F.coalesce(F.col("text"), F.lit(""))
    return stored.select(
        "doc_id", (F.octet_length(content) + 1).cast("long").alias("size"),
        F.crc32(F.encode(content, "UTF-8")).alias("text_crc32"), F.lit("rows").alias("law"),
        F.col("_shard").alias("shard"), F.col("_slot").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
