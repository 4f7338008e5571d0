"""Figures in the files that training runs write, as one table over all runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.functions.clock import decimal_text
from courtline.sources.feed import is_json

METRICS_FILE = "training_metrics.json"
TABLE_FILES = ["calibration_bins.csv", "feature_importance.csv"]

_FILE = ["run_id", "file_name", "written_at"]


def _fields(line: Column) -> Column:
    """The fields of a CSV line; a quoted one may hold commas and doubled quotes."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(r',("(?:[^"]|"")*"|[^,]*)'), F.lit(1))
    return F.transform(raw, lambda f: F.when(
        f.startswith('"'), F.replace(F.regexp_replace(f, '^"|"$', ""), F.lit('""'), F.lit('"')))
        .otherwise(f))


def training_artifacts(files: DataFrame) -> DataFrame:
    """One row for each number in the newest version of every run's files.

    ``files`` has run_id, file_name, file_id, written_at and content. Metrics are
    named by their key (measure); table cells by the line's first field (item) and
    the column (measure). ``previous_value`` is the same figure in the run before.
    Files that are empty, unreadable or of another name give no rows.
    """
    newest = files.groupBy("run_id", "file_name").agg(
        F.max_by(F.struct("content", "written_at"), F.struct("written_at", "file_id")).alias("_f")
    ).select("run_id", "file_name", "_f.content", "_f.written_at")

    metrics = newest.where((F.col("file_name") == METRICS_FILE) & is_json(F.col("content"))).select(
        *_FILE, F.explode(F.from_json("content", "map<string,variant>")).alias("measure", "_v"))
    numeric = F.schema_of_variant("_v").rlike("^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$")
    metrics = metrics.where(numeric).select(
        *_FILE, F.lit("").alias("item"), "measure", F.try_variant_get("_v", "$", "double").alias("value"))

    lines = F.split("content", "\r?\n")
    cells = (newest.where(F.col("file_name").isin(TABLE_FILES))
             .select(*_FILE, _fields(F.get(lines, 0)).alias("_names"),
                     F.explode(F.slice(lines, 2, F.greatest(F.size(lines), F.lit(1)))).alias("_line"))
             .select(*_FILE, "_names", _fields(F.col("_line")).alias("_cells"))
             .select(*_FILE, "_names", F.get("_cells", 0).alias("item"),
                     F.posexplode("_cells").alias("_at", "_cell"))
             .where(F.col("_at") > 0)
             .select(*_FILE, "item", F.get("_names", "_at").alias("measure"),
                     decimal_text(F.col("_cell")).alias("value")))
    # one value for each run that wrote the figure
    earlier = Window.partitionBy("file_name", "item", "measure").orderBy("written_at", "run_id")
    return (metrics.unionByName(cells).where(F.col("value").isNotNull() & F.col("measure").isNotNull())
            .select("run_id", "file_name", "item", "measure", "value", "written_at",
                    F.lag("value").over(earlier).alias("previous_value")))


def written_artifacts(spark: SparkSession, artifact_dir: str, run_id: str) -> DataFrame:
    """The files a training run wrote below ``artifact_dir``, as ``training_artifacts``
    reads them."""
    parts = []
    for name in [METRICS_FILE, *TABLE_FILES]:
        folder = f"{artifact_dir}/{name.partition('.')[0]}"
        parts.append(spark.read.text(folder, wholetext=True).select(
            F.lit(run_id).alias("run_id"), F.lit(name).alias("file_name"), F.lit(0).alias("file_id"),
            F.col("_metadata.file_modification_time").alias("written_at"),
            F.col("value").alias("content")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
