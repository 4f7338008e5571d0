"""Ordered statistics within groups that may be very large.

A window partitioned by a group key sends the whole group to one task. Model
paths, load-test runs and label classes are few, so each can hold a large share
of all rows. These helpers spread one group over many tasks instead:

1. Range-partition by (group, order) so a large group spans many partitions.
2. Sum the weights of each (group, partition) slice: a small table.
3. Running totals over those slices give each slice its offset.
4. A window over (group, partition), where each slice holds at most one range
   partition's rows, adds the local running sum.

The range-partitioned frame is checkpointed so that both uses see the same
partition bounds (see :func:`pinned`).

The result is the exact exclusive prefix sum, whatever the skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.session import checkpoint_root

_PID = "_slice"


def pinned(df: DataFrame) -> DataFrame:
    """Fix a frame's rows and partitioning for every later use.

    The slice ids come from the range partition each row lands in. Two branches
    of one plan that re-ran the range shuffle could sample different bounds, so
    the frame is checkpointed (lazily, to the shared checkpoint folder): all
    uses read one shuffle, and a lost executor cannot change the assignment.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=False)


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def prefix_sum_slices(df: DataFrame, group_cols: list[str], order_cols: list[str | Column],
                      weight: str | Column, out_col: str,
                      num_partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """:func:`prefix_sum`, also returning the slice table.

    The first frame keeps ``_slice``, the range partition a row landed in. The
    second has one row per (group, slice): ``_offset`` (weight before the
    slice) and ``_slice_w`` (weight inside it). It is small: at most one row
    per partition plus one per group.
    """
    w = F.col(weight) if isinstance(weight, str) else weight
    n = _partitions(df, num_partitions)
    ranged = pinned(df.withColumn("_w", w)
                    .repartitionByRange(n, *[F.col(c) for c in group_cols], *order_cols)
                    .withColumn(_PID, F.spark_partition_id()))
    slices = ranged.groupBy(*group_cols, _PID).agg(F.sum("_w").alias("_slice_w"))
    running = Window.partitionBy(*group_cols).orderBy(_PID).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = slices.select(*group_cols, _PID, "_slice_w",
                            F.coalesce(F.sum("_slice_w").over(running), F.lit(0))
                            .alias("_offset"))
    local = Window.partitionBy(*group_cols, _PID).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1)
    out = (ranged.withColumn("_local", F.coalesce(F.sum("_w").over(local), F.lit(0)))
           .join(offsets.drop("_slice_w"), [*group_cols, _PID])
           .withColumn(out_col, F.col("_local") + F.col("_offset")))
    return out.drop("_w", "_local", "_offset"), offsets


def prefix_sum(df: DataFrame, group_cols: list[str], order_cols: list[str | Column],
               weight: str | Column, out_col: str,
               num_partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: the sum of ``weight`` over rows of the same group that sort
    strictly before this row by ``order_cols`` (ascending). Rows must be distinct
    in (group, order): callers aggregate equal keys first.
    """
    out, _ = prefix_sum_slices(df, group_cols, order_cols, weight, out_col, num_partitions)
    return out.drop(_PID)


def kth_smallest(values: DataFrame, group_cols: list[str], value_col: str,
                 targets: DataFrame, index_col: str, out_col: str) -> DataFrame:
    """For each row of ``targets`` (group columns plus a 0-based ``index_col``),
    the value at that index of the group's ascending list of ``value_col``.

    Equal values are counted together first, so a value repeated many times is
    one row. Each target is matched to the slice holding its index using the
    small slice table, and only then to the rows of that slice, so no join
    gathers a whole group in one task.
    """
    counts = values.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_n"))
    ranked, offsets = prefix_sum_slices(counts, group_cols, [F.col(value_col)], "_n", "_before")
    idx = F.col(index_col)
    located = (targets.join(offsets, group_cols)
               .where((idx >= F.col("_offset")) & (idx < F.col("_offset") + F.col("_slice_w")))
               .drop("_offset", "_slice_w"))
    hit = (ranked.join(located, [*group_cols, _PID])
           .where((idx >= F.col("_before")) & (idx < F.col("_before") + F.col("_n"))))
    return hit.select(*group_cols, *[c for c in targets.columns if c not in group_cols],
                      F.col(value_col).alias(out_col))


def prefix_sums(df: DataFrame, group_cols: list[str], order_cols: list[str | Column],
                weights: dict[str, Column], num_partitions: int | None = None) -> DataFrame:
    """:func:`prefix_sum` of several whole-number weights at once, named by their keys."""
    names = list(weights)
    ranged = pinned(df.withColumns({f"_w_{n}": w.cast("long") for n, w in weights.items()})
                    .repartitionByRange(_partitions(df, num_partitions),
                                        *[F.col(c) for c in group_cols], *order_cols)
                    .withColumn(_PID, F.spark_partition_id()))
    earlier = Window.partitionBy(*group_cols).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy(*group_cols, _PID).agg(*[F.sum(f"_w_{n}").alias(n) for n in names])
               .select(*group_cols, _PID, *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"_o_{n}")
                                            for n in names]))
    local = Window.partitionBy(*group_cols, _PID).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1)
    summed = ranged.select(*df.columns, _PID, *[F.coalesce(F.sum(f"_w_{n}").over(local), F.lit(0))
                                                .alias(f"_l_{n}") for n in names])
    return summed.join(offsets, [*group_cols, _PID]).select(
        *df.columns, *[(F.col(f"_l_{n}") + F.col(f"_o_{n}")).alias(n) for n in names])
