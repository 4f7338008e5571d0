"""courtline: basketball play-by-play analytics as Spark DataFrame jobs.

Feed documents land as JSON text; ingest turns them into keyed ``games`` and
``plays`` tables; features, a boosted-tree win-probability model, scoring and
reports are all DataFrame functions that run on the whole tables at once.

Layout
------
``sources``    table readers, feed parsing, snapshot CSV files, warehouse writes
``functions``  column expressions (clock parsing, features, display formats)
``operators``  DataFrame -> DataFrame building blocks (reports, evaluation, ...)
``plans``      end-to-end jobs taking ``(spark, base_dir)``
``streaming``  Structured Streaming versions of ingest and scoring
"""

__all__ = ["session"]
