"""Turn raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and works on what the stage before it
kept; ``sf_dir`` holds the tables to learn from. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.language import identify_languages, learn_languages
from courtline.llm.packing import pack_documents
from courtline.llm.personal_data import redact_personal_data
from courtline.llm.quality import learn_quality, score_quality
from courtline.llm.similarity_join import similar_texts
from courtline.session import scratch_path

#: A document goes when the quality model gives it less than this chance to be good.
LEAST_QUALITY = 0.1
#: A document goes when less than this share of its n-grams are its language's own.
#: Of 1,149 held-out documents this drops none, and all but 43 once their language is
#: left out of the learned ones.
LEAST_SHARE = 0.5


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model, learned from ``labels``, is fairly sure
    are bad; in doubt they stay. An empty document goes too: there is nothing to train on."""
    stored = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = learn_quality(stored, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    worded = docs.where(F.col("text").rlike(r"\S"))
    return (score_quality(worded, model, score="_quality").where(F.col("_quality") >= LEAST_QUALITY)
            .select(*docs.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language that the labelled ones are written in, and fill
    in the language where it is missing."""
    known = learn_languages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    found = identify_languages(docs, known, lang="_lang", score="_score", share="_share")
    return (found.where(F.col("_share") >= LEAST_SHARE)
            .withColumn("lang", F.coalesce("lang", "_lang")).select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate class, whatever its id: a repeated
    row stays once, and documents without an id stay if their texts differ."""
    path = scratch_path(spark, "numbered")
    # stored, so that every later use sees the same numbers
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.parquet(path)
    kept = similar_texts(numbered, key="_row").where(F.col("_row") == F.col("class_id")).select("_row")
    return numbered.join(kept, "_row", "left_semi").select(*docs.columns)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind and count the characters anew."""
    changed = redact_personal_data(docs)
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2,048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written and read back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    path = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
