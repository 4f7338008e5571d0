"""Load-test statistics of the scoring service from its request log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.operators.ranking import kth_smallest

PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def latency_summary(log: DataFrame) -> DataFrame:
    """Per run: counts, throughput, and exact mean, percentiles and max of
    successful latencies (all 0 without successes).

    A percentile q is the element at index ``round((n - 1) * q)`` (halves to
    even) of the ascending latencies. It is selected with a distributed prefix
    count, so a run with a huge log is not sorted in one task.
    """
    end_us = F.unix_micros("started_at").cast("double") + F.col("latency_ms") * 1000.0
    ok_lat = F.when(F.col("ok"), F.col("latency_ms"))
    runs = log.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("ok")).alias("successes"),
        ((F.max(end_us) - F.min(F.unix_micros("started_at")).cast("double")) / 1e6)
        .alias("elapsed_seconds"),
        F.avg(ok_lat).alias("mean_ms"),
        F.max(ok_lat).alias("max_ms"))
    targets = runs.where(F.col("successes") > 0).select(
        "run_id", F.explode(F.array(*[
            F.struct(F.lit(name).alias("q"),
                     F.bround((F.col("successes") - 1) * F.lit(q), 0).cast("bigint").alias("idx"))
            for name, q in PERCENTILES.items()])).alias("_t")).select("run_id", "_t.q", "_t.idx")
    picked = kth_smallest(log.where(F.col("ok")).select("run_id", "latency_ms"), ["run_id"],
                          "latency_ms", targets, "idx", "value")
    wide = picked.groupBy("run_id").agg(*[
        F.max(F.when(F.col("q") == name, F.col("value"))).alias(name) for name in PERCENTILES])
    out = runs.join(wide, "run_id", "left")
    zero = F.lit(0.0)
    return out.select(
        "run_id", "requests", "successes",
        (F.col("requests") - F.col("successes")).alias("failures"),
        "elapsed_seconds",
        F.when(F.col("elapsed_seconds") > 0, F.col("successes") / F.col("elapsed_seconds"))
        .otherwise(zero).alias("throughput_rps"),
        F.coalesce("mean_ms", zero).alias("mean_ms"),
        *[F.coalesce(name, zero).alias(name) for name in PERCENTILES],
        F.coalesce("max_ms", zero).alias("max_ms"))


#: Equal steps at which a run's sketch is read.
SKETCH_STEPS = 2000


def latency_percentiles_approx(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50 / p95 / p99 of successful latencies per run.

    A Greenwald-Khanna sketch per run (``percentile_approx``) merges across tasks,
    so no run is gathered in one place. It is read at fixed steps, and each
    percentile takes the step that falls on the rank nearest to ``q * (n - 1)``:
    exact for small runs, and within a small part of 1% of ``n`` for large ones.
    """
    steps = [i / SKETCH_STEPS for i in range(SKETCH_STEPS + 1)]
    agg = log.where(F.col("ok")).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("successes"),
        F.percentile_approx("latency_ms", steps, accuracy).alias("_values"))

    def at(q: float) -> Column:
        rank = F.bround((F.col("successes") - 1) * F.lit(q), 0)
        return F.get("_values", F.round((rank + 0.5) / F.col("successes") * SKETCH_STEPS).cast("int"))

    return agg.select("run_id", "successes", *[at(q).alias(n) for n, q in PERCENTILES.items()])
