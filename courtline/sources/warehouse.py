"""The warehouse: keyed Parquet tables with merge (upsert), append and
cascade-delete writes.

Layout: ``<root>/<table>.parquet`` is a Parquet folder partitioned by ``bucket =
pmod(xxhash64(game_id), buckets)``, normally one file per bucket and write (an
oversized bucket is split across tasks), sorted by
game and play order so a one-game read skips other row groups. Choose
``buckets`` so a bucket holds on the order of a gigabyte; the first write stores
the number under ``<root>/_layout``, and it can't be changed afterwards.

A merge reads and rewrites only the buckets its new rows touch: the merged rows of
those buckets are staged under ``<root>/_staging`` and then swapped in with dynamic
partition overwrite. A complete staging folder is the only full copy until the swap
ends, so it is removed after success only, and every write first finishes swaps that
were interrupted, in their order. There is a single writer at a time. It writes games before plays,
so a failed run is repaired by running it again (merges are idempotent).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from courtline import schemas
from courtline.session import checkpoint_root

DEFAULT_BUCKETS = 64
#: Merged rows of a bucket that one task sorts and writes, about.
PIECE_ROWS = 200_000
#: How many files a task may write at once; Spark sorts rows by partition if it is 0.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
KEYS = {
    "games": ["game_id"],
    "plays": ["game_id", "play_id"],
    "predictions": ["game_id", "play_id", "model_path"],
    "play_versions": ["game_id", "play_id"],
    "game_versions": ["game_id"],
    "live_predictions": ["game_id", "play_id", "model_path"],
}
#: Sort order inside a bucket file.
SORT = {"games": ["game_id"], "plays": ["game_id", "sequence_number", "play_id"],
        "predictions": ["game_id", "play_id", "model_path"],
        "play_versions": ["game_id", "play_id"], "game_versions": ["game_id"],
        "live_predictions": ["game_id", "play_id", "model_path"]}
#: Tables keyed by game are bucketed by it; the logs are appended as is.
BUCKETED = ("games", "plays", "predictions", "play_versions", "game_versions", "live_predictions")
LOGS = {"ingest_runs": schemas.INGEST_RUNS, "training_runs": schemas.TRAINING_RUNS,
        "quarantine": schemas.QUARANTINE}
WAREHOUSE_SCHEMAS = {"games": schemas.GAMES, "plays": schemas.PLAYS,
                     "predictions": schemas.PREDICTIONS, **LOGS,
                     "play_versions": schemas.PLAY_VERSIONS,
                     "game_versions": schemas.GAME_VERSIONS,
                     "live_predictions": schemas.LIVE_PREDICTIONS}


def merge_rows(old: DataFrame, new: DataFrame, keys: list[str], placed_by: tuple[str, ...] = ()) -> DataFrame:
    """Insert-or-replace ``new`` into ``old`` on ``keys``: old rows whose key has
    a new row are dropped entirely, every new row is kept.

    With ``placed_by`` (columns that follow from the keys) the rows move once, to tasks
    chosen by these columns, and can be written from there.
    """
    rows = old.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))
    if placed_by:
        rows = rows.repartition(*placed_by)
    replaced = F.max("_new").over(Window.partitionBy(*placed_by, *keys))
    unkeyed = reduce(Column.__or__, [F.col(k).isNull() for k in keys])  # replaced by nothing
    return rows.withColumn("_replaced", replaced).where(
        F.col("_new") | ~F.col("_replaced") | unkeyed).drop("_new", "_replaced")


def bucket_of(game_id: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(game_id), F.lit(buckets)).cast("int")


class Warehouse:
    """Keyed tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        """``buckets`` counts for a new warehouse; an existing one has its own, and
        asking for another number is an error."""
        self.spark = spark
        self.root = root.rstrip("/")
        stored = self._stored_buckets()
        if buckets and stored and buckets != stored:
            raise ValueError(f"{root} has {stored} buckets, not {buckets}")
        self.buckets = stored or buckets or DEFAULT_BUCKETS
        checkpoint_root(spark)

    # -- paths and the file system -------------------------------------------------
    def path(self, name: str) -> str:
        """``<root>/<name>.parquet``, the layout the table readers expect, so
        every job can run on a warehouse root directly."""
        return f"{self.root}/{name}.parquet"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def exists(self, name: str) -> bool:
        fs, p = self._fs(self.path(name))
        return fs.exists(p)

    def _names(self, path: str) -> list[str]:
        """Names in a folder; none if it doesn't exist."""
        fs, p = self._fs(path)
        return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []

    def _mark(self, path: str) -> None:
        fs, p = self._fs(path)
        fs.create(p, True).close()

    def _stored_buckets(self) -> int | None:
        counts = [int(n.removeprefix("buckets-")) for n in self._names(f"{self.root}/_layout")
                  if n.startswith("buckets-")]
        return counts[0] if counts else None

    def _rename(self, src: str, dst: str) -> None:
        fs, s = self._fs(src)
        _, d = self._fs(dst)
        if not fs.rename(s, d):
            raise RuntimeError(f"could not move {src} to {dst}")

    def _remove_own(self, path: str) -> None:
        """Delete a staging folder this writer created in the same run."""
        fs, p = self._fs(path)
        fs.delete(p, True)

    # -- reading -------------------------------------------------------------------
    def read(self, name: str, buckets: list[int] | None = None) -> DataFrame:
        """A table's rows, or those in ``buckets`` of a bucketed one."""
        schema = WAREHOUSE_SCHEMAS[name]
        if buckets is None:
            df = self.spark.read.schema(schema).parquet(self.path(name))
        else:
            df = self._stored(name, buckets)
        return df.select(*schema.fieldNames())

    def _stored(self, name: str, buckets: list[int]) -> DataFrame:
        """Rows with their stored ``bucket``, which prunes the scan to ``buckets``."""
        return (self.spark.read.schema(self._bucketed_schema(name)).parquet(self.path(name))
                .where(F.col("bucket").isin(buckets)))

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """The buckets that the games of ``rows`` belong to: as many numbers as the
        warehouse has buckets at most."""
        found = rows.select(bucket_of(F.col("game_id"), self.buckets).alias("bucket")).distinct()
        return sorted(r["bucket"] for r in found.collect())

    # -- setup ---------------------------------------------------------------------
    def ensure_tables(self, names: tuple[str, ...] | None = None,
                      now: dt.datetime | None = None) -> list[str]:
        """Create missing tables (all, or ``names``). A play table lacking
        ``play_id`` or ``sequence_number`` is first moved aside as
        ``play_by_play_legacy_<UTC stamp>``. Returns the tables created."""
        created = []
        self._recover()
        if self.exists("plays"):
            try:
                cols = set(self.spark.read.parquet(self.path("plays")).columns)
            except AnalysisException:
                cols = {"play_id", "sequence_number"}  # no data files yet: nothing to check
            if not {"play_id", "sequence_number"} <= cols:
                stamp = (now or dt.datetime.now(dt.timezone.utc)).strftime("%Y%m%d%H%M%S")
                self._rename(self.path("plays"), self.path(f"play_by_play_legacy_{stamp}"))
        for name, schema in WAREHOUSE_SCHEMAS.items():
            if names is not None and name not in names:
                continue
            if not self.exists(name):
                empty = self.spark.createDataFrame([], schema)
                self._write_new(name, empty)
                created.append(name)
        return created

    def _laid_out(self, name: str, rows: DataFrame) -> DataFrame:
        """Cluster rows by bucket (normally one file per bucket), sorted for
        pruning. A rebalance rather than a plain repartition lets adaptive
        execution split a bucket that a hot game makes too large for one task."""
        return rows.hint("rebalance", "bucket").sortWithinPartitions("bucket", *SORT[name])

    def _write_new(self, name: str, df: DataFrame) -> None:
        if name in BUCKETED:
            if self._stored_buckets() is None:
                self._mark(f"{self.root}/_layout/buckets-{self.buckets}")
            rows = df.withColumn("bucket", bucket_of(F.col("game_id"), self.buckets))
            self._laid_out(name, rows).write.mode("errorifexists").partitionBy(
                "bucket").parquet(self.path(name))
        else:
            df.write.mode("errorifexists").parquet(self.path(name))

    def load(self, name: str, df: DataFrame) -> None:
        """Create a table from existing rows (a first load)."""
        schema = WAREHOUSE_SCHEMAS[name]
        self._write_new(name, df.select(*[F.col(f.name).cast(f.dataType) for f in schema]))

    # -- writing -------------------------------------------------------------------
    def append(self, name: str, rows: DataFrame) -> None:
        schema = WAREHOUSE_SCHEMAS[name]
        out = rows.select(*[F.col(f.name).cast(f.dataType) for f in schema])
        if name in BUCKETED:
            self._recover()
            out = self._laid_out(name, out.withColumn("bucket",
                                                      bucket_of(F.col("game_id"), self.buckets)))
            out.write.mode("append").partitionBy("bucket").parquet(self.path(name))
        else:
            out.write.mode("append").parquet(self.path(name))

    def _bucketed_schema(self, name: str) -> T.StructType:
        schema = WAREHOUSE_SCHEMAS[name]
        return T.StructType(schema.fields + [T.StructField("bucket", T.IntegerType())])

    def quarantine(self, bad: DataFrame, run_id: str) -> None:
        """Keep fetches that can't be loaded; one kept before stays as it is."""
        new = bad.join(self.read("quarantine").select("fetch_id"), "fetch_id", "left_anti")
        self.append("quarantine", new.withColumn("run_id", F.lit(run_id))
                    .withColumn("quarantined_at", F.current_timestamp()))

    def _replace_buckets(self, name: str, rows: DataFrame) -> list[int]:
        """Overwrite exactly the buckets present in ``rows``, which are clustered by bucket
        (staged first, since a table cannot be overwritten while it is being read); returns
        those buckets."""
        # folders sort by their numbers, so swaps that fail can be repeated in order
        number = 1 + max([int(n.split("-")[0]) for n in self._names(f"{self.root}/_staging")
                          if n.split("-")[0].isdigit()], default=0)
        staging = f"{self.root}/_staging/{number:012d}-{name}"
        rows.sortWithinPartitions("bucket", *SORT[name]).write.mode("errorifexists").partitionBy(
            "bucket").parquet(staging)
        written = self._swap_in(name, staging)
        self._remove_own(staging)
        return written

    def _swap_in(self, name: str, staging: str) -> list[int]:
        staged = self.spark.read.schema(self._bucketed_schema(name)).parquet(staging)
        # a staged file holds one bucket in order: with a file open for each bucket, tasks
        # copy the rows as they come and needn't hold and sort them by bucket again
        before = self.spark.conf.get(OPEN_FILES)
        self.spark.conf.set(OPEN_FILES, self.buckets)
        try:
            staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                "bucket").parquet(self.path(name))
        finally:
            self.spark.conf.set(OPEN_FILES, before)
        return [int(n.removeprefix("bucket=")) for n in self._names(staging)
                if n.startswith("bucket=")]

    def _recover(self) -> None:
        """Finish swaps that were interrupted, oldest first, before anything newer is
        written. Another run may have made their staging folders, so they stay and are
        marked as applied."""
        for folder in sorted(self._names(f"{self.root}/_staging")):
            staging = f"{self.root}/_staging/{folder}"
            inside = self._names(staging)
            if "_SUCCESS" in inside and "_applied" not in inside:
                self._swap_in(folder.split("-")[1], staging)
                self._mark(f"{staging}/_applied")

    def merge(self, name: str, new_rows: DataFrame, written_at: Column | None = None) -> None:
        """Upsert ``new_rows`` into a keyed table, rewriting only touched buckets.

        Every column of a replaced row is overwritten, NULLs included;
        ``updated_at`` (games, plays) is the write time.
        """
        self._recover()
        keys = KEYS[name]
        schema = WAREHOUSE_SCHEMAS[name]
        new = new_rows
        if "updated_at" in schema.fieldNames():
            new = new.withColumn("updated_at", written_at if written_at is not None
                                 else F.current_timestamp())
        # The new rows are written once to the checkpoint folder: the merge
        # reads them several times, and a lost executor must not re-derive them.
        new = (new.select(*[F.col(f.name).cast(f.dataType) for f in schema])
               .withColumn("bucket", bucket_of(F.col("game_id"), self.buckets))).checkpoint()
        old = self._stored(name, self.buckets_of(new))
        # a bucket is written in pieces that hold all rows of a key, so that neither it nor
        # a hot game is too large for a task
        largest = (old.select("bucket").union(new.select("bucket")).groupBy("bucket").count()
                   .agg(F.max("count")).first()[0] or 0)
        piece = F.pmod(F.xxhash64(*keys), F.lit(1 + largest // PIECE_ROWS))
        self._replace_buckets(name, merge_rows(old.withColumn("_piece", piece), new.withColumn("_piece", piece),
                                               keys, ("bucket", "_piece")).drop("_piece"))

    def delete_games(self, game_ids: DataFrame) -> None:
        """Remove the games and, by cascade, their plays and predictions.

        Dynamic overwrite leaves buckets without a row alone, so each bucket that
        loses its last game is overwritten by an empty file: with buckets of the
        intended size, few deletes do that to any.
        """
        self._recover()
        ids = game_ids.select(F.col("game_id").cast("string")).distinct().checkpoint()
        touched = self.buckets_of(ids)
        for name in ("games", "plays", "predictions"):
            held = {int(n.removeprefix("bucket=")) for n in self._names(self.path(name))
                    if n.startswith("bucket=")}
            written = self._replace_buckets(
                name, self._stored(name, touched).join(ids, "game_id", "left_anti").hint("rebalance", "bucket"))
            for bucket in sorted(held.intersection(touched).difference(written)):
                self.spark.createDataFrame([], WAREHOUSE_SCHEMAS[name]).coalesce(1).write.mode(
                    "overwrite").parquet(f"{self.path(name)}/bucket={bucket}")
