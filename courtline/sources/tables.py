"""Scan warehouse and landing tables stored as Parquet, with explicit schemas.

Each table lives at ``<base_dir>/<name>.parquet`` (a file or a folder of
files). Reading with the declared schema skips inference, and leaves column
pruning and filter pushdown to Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtline import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table by name with its declared schema."""
    schema = schemas.TABLES[name]
    df = spark.read.schema(schema).parquet(table_path(base_dir, name))
    # a bucketed warehouse table also carries its partition column; keep the declared ones
    return df.select(*schema.fieldNames())


class Tables:
    """Lazy accessors for the tables under one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)


def read_jdbc_table(spark: SparkSession, url: str, table: str, name: str,
                    properties: dict[str, str] | None = None,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None
                    ) -> DataFrame:
    """Read a warehouse table kept in a relational database, typed like ours.

    ``name`` picks the declared schema the columns are cast to. With a numeric
    ``partition_column`` and bounds, the read is split into ``num_partitions``
    parallel range queries instead of one connection.
    """
    schema = schemas.TABLES[name]
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions or 8))
    df = reader.load()
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
