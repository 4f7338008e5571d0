"""Find all pairs of texts whose word n-grams are alike, and the groups they form.

1. Texts with the same set of n-grams become one set with a number of copies.
2. Bands of MinHash values connect every two sets that may be alike: a pair at the
   threshold shares none of them once in millions of cases.
3. Each connected group is compared in blocks of bounded size. For every pair,
   MinHash values are compared a few at a time, and the pair is dropped as soon as
   the posterior probability that it reaches the threshold is below a tolerance.
   The n-grams of what is left are compared exactly.

Pairs never leave the task that compares them: it returns each set's number of
links and the group they put it in.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.batches import small_batches
from courtline.operators.graph import join_per_key, linked_groups
from courtline.session import scratch_path

WORDS = 5
THRESHOLD = 0.8
#: Values in a band, and bands: (1 - 0.8 ** 6) ** 50 is 3 in 10 million.
BAND_VALUES, BANDS = 6, 50
#: MinHash values compared at once and in all, and the posterior probability of
#: reaching the threshold below which a pair is dropped.
STEP_VALUES, MOST_VALUES, TOLERANCE = 16, 96, 1e-7
#: Sets in one block of a large group.
BLOCK_SETS = 768


def ngrams(text: str, words: int = WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct n-grams of a whole text's lower-case
    words. A shorter text is one n-gram, and a text without words has none."""
    found = text.lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashed = pd.util.hash_array(np.array(found, object), categorize=False)
    count = max(1, len(found) - words + 1)
    total = np.full(count, min(len(found), words), np.uint64)
    for i in range(min(words, len(found))):
        total = (total ^ total >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
        total += hashed[i:i + count]
    total = (total ^ total >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(total)


class MinHash:
    """``count`` seeded MinHash values of a set of n-grams."""

    def __init__(self, count: int, seed: int):
        draw = np.random.default_rng(seed)
        self.factors = draw.integers(0, 1 << 31, (count, 1), np.uint32) * np.uint32(2) + np.uint32(1)
        self.masks = draw.integers(0, 1 << 32, (count, 1), np.uint32)

    def __call__(self, grams: np.ndarray) -> np.ndarray:
        hashed = (grams >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self.factors), 0xFFFFFFFF, np.uint32)
        for start in range(0, len(hashed), 1024):  # keeps the products in the cache
            part = (hashed[start:start + 1024] ^ self.masks) * self.factors
            np.minimum(least, part.min(axis=1), out=least)
        return least


def band_keys(values: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of MinHash values, different in every band."""
    bands = values.reshape(BANDS, BAND_VALUES).astype(np.uint64)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(BAND_VALUES):
        keys = (keys ^ keys >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + bands[:, i]
    return ((keys ^ keys >> np.uint64(32)) * np.uint64(0x94D049BB133111EB)).view(np.int64)


def least_matches(compared: int, threshold: float, tolerance: float) -> int:
    """Equal MinHash values, of ``compared``, from which a pair may go on: with fewer,
    the similarity (uniform before) reaches the threshold with less than ``tolerance``."""
    below = 0.0
    for matches in range(compared + 1):
        below += (comb(compared + 1, matches) * threshold ** matches
                  * (1 - threshold) ** (compared + 1 - matches))
        if below >= tolerance:
            return matches
    return compared


def linked_pairs(sets: list[np.ndarray], values: np.ndarray, first: np.ndarray,
                 second: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Those of the pairs (first[i], second[i]) of ``sets``, with their MinHash
    ``values`` by row, that reach the threshold."""
    sizes = np.array([len(s) for s in sets])
    fits = (np.minimum(sizes[first], sizes[second])
            >= threshold * np.maximum(sizes[first], sizes[second]) - 1e-9)
    first, second = first[fits], second[fits]
    matches = np.zeros(len(first), np.int64)
    for start in range(0, MOST_VALUES, STEP_VALUES):
        part = values[:, start:start + STEP_VALUES]
        matches += (part[first] == part[second]).sum(axis=1)
        going = matches >= least_matches(start + STEP_VALUES, threshold, TOLERANCE)
        first, second, matches = first[going], second[going], matches[going]
    if not len(first):
        return first, second
    rows = np.union1d(first, second)
    common = _common(sets, rows)[np.searchsorted(rows, first), np.searchsorted(rows, second)]
    alike = common >= threshold * (sizes[first] + sizes[second] - common) - 1e-6
    return first[alike], second[alike]


def _common(sets: list[np.ndarray], rows: np.ndarray) -> np.ndarray:
    """How many n-grams every two of ``rows`` share, as products of 0/1 matrices that
    hold some thousand n-grams each."""
    owner = np.repeat(np.arange(len(rows)), [len(sets[r]) for r in rows])
    _, gram, counts = np.unique(np.concatenate([sets[r] for r in rows]), return_inverse=True,
                                return_counts=True)
    shared = counts[gram] > 1
    owner, gram = owner[shared], (np.cumsum(counts > 1) - 1)[gram[shared]]
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    common = np.zeros((len(rows), len(rows)), np.float32)
    for start in range(0, int(gram[-1]) + 1 if len(gram) else 0, 4096):
        part = slice(*np.searchsorted(gram, [start, start + 4096]))
        has = np.zeros((len(rows), 4096), np.float32)
        has[owner[part], gram[part] - start] = 1
        common += has @ has.T
    return common


def groups_of(count: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The smallest member of each of ``count`` members' group under the given links."""
    group = np.arange(count)
    while True:
        new = group.copy()
        np.minimum.at(new, first, group[second])
        np.minimum.at(new, second, group[first])
        new = new[new]
        if (new == group).all():
            return group
        group = new


def text_sets(df: DataFrame, key: str, text: str) -> DataFrame:
    """(id, set_key, bands) of every text; without words, the last two are null."""
    @F.arrow_udf("set_key binary, bands array<long>")
    def described(texts: pa.Array) -> pa.Array:
        sketch, keys, bands = MinHash(BANDS * BAND_VALUES, 1), [], []
        for content in texts:
            grams = ngrams(content.as_py() or "")
            keys.append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest()
                        if len(grams) else None)
            bands.append(band_keys(sketch(grams)) if len(grams) else None)
        pa.default_memory_pool().release_unused()  # other work may follow in this process
        return pa.StructArray.from_arrays(
            [pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["set_key", "bands"])

    return df.select(F.col(key).alias("id"), described(F.col(text)).alias("_s")).select("id", "_s.*")


def similar_texts(df: DataFrame, key: str = "doc_id", text: str = "text",
                  threshold: float = THRESHOLD) -> DataFrame:
    """(``key``, class_id, links) of every row of ``df``: the smallest key among the
    texts it is connected with by links, and its number of links, that is of other
    rows whose word n-grams have a Jaccard similarity of ``threshold`` or more with
    its own. Equal texts, repeated rows included, are linked.

    A text that is null or has no words is linked with nothing and is its own class.
    ``key`` is a number that tells texts apart. Other columns are ignored.
    """
    spark = df.sparkSession
    small_batches(spark)
    path = scratch_path(spark, "similar-texts")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{path}/{name}")
        return spark.read.schema(table.schema).parquet(f"{path}/{name}")

    texts = stored(text_sets(df, key, text), "texts")
    worded = texts.where(F.col("set_key").isNotNull())
    sets = stored(worded.groupBy("set_key").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"),
        F.first("bands").alias("bands")), "sets")

    # any two sets with a common band are connected through the band's smallest set
    banded = sets.select("id", F.explode("bands").alias("band"))
    heads = banded.groupBy("band").agg(F.min("id").alias("head"), F.count(F.lit(1)).alias("n"))
    edges = (join_per_key(banded, heads.where(F.col("n") > 1), "band", "n", sets.count())
             .where(F.col("id") != F.col("head"))
             .select(F.col("id").alias("a"), F.col("head").alias("b")).distinct())
    members = stored(linked_groups(edges), "members")

    # a large group is cut into parts, and every two parts meet in a block
    parts = members.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS)
                                             .cast("int").alias("parts"))
    part, other = F.col("part"), F.col("other")
    placed = (members.join(parts, "component").join(sets.select("id", "copies"), "id")
              .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
              .join(df.select(F.col(key).alias("id"), F.col(text).alias("text")), "id")
              .dropDuplicates(["id"])  # a repeated row would be in every block again
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("id", "copies", "text", "component", "part",
                      F.least(part, other).alias("one"), F.greatest(part, other).alias("two")))
    # Spark hands over one block at a time, so memory doesn't grow with the group
    compared = (placed.groupBy("component", "one", "two")
                .applyInArrow(_compare(threshold), "id long, links long, head long"))
    compared = stored(compared, "compared")
    links = compared.groupBy("id").agg(F.sum("links").alias("links"))
    classes = linked_groups(compared.select(F.col("id").alias("a"), F.col("head").alias("b")))

    known = (sets.select("set_key", "id", "copies").join(links, "id", "left")
             .join(classes, "id", "left").select(
                 "set_key", F.coalesce("component", "id").alias("class_id"),
                 (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    alone = texts.where(F.col("set_key").isNull()).select(
        "id", F.col("id").alias("class_id"), F.lit(0).cast("long").alias("links"))
    return (worded.join(known, "set_key").select("id", "class_id", "links")
            .unionByName(alone).withColumnRenamed("id", key))


def _compare(threshold: float):
    """Compares the sets of one block; returns each set's links and smallest partner."""
    sketch = MinHash(MOST_VALUES, 2)

    def compare(rows: pa.Table) -> pa.Table:
        two_parts = rows["one"][0] != rows["two"][0]
        block = rows.select(["id", "copies", "part", "text"]).to_pandas().sort_values("id")
        found = _compare_block(block, two_parts, threshold, sketch)
        pa.default_memory_pool().release_unused()
        return pa.Table.from_pandas(found, preserve_index=False)

    return compare


def _pairs(count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of ``count`` members, some ten thousand at a time."""
    rows = max(1, 65_536 // count)
    for start in range(0, count, rows):
        first, second = np.meshgrid(np.arange(start, min(count, start + rows)),
                                    np.arange(count), indexing="ij")
        later = second > first
        yield first[later], second[later]


def _compare_block(block: pd.DataFrame, two_parts: bool, threshold: float,
                   sketch: MinHash) -> pd.DataFrame:
    ids, copies = block["id"].to_numpy(), block["copies"].to_numpy()
    part, sets = block["part"].to_numpy(), [ngrams(t) for t in block["text"]]
    values = np.array([sketch(s) for s in sets])
    links, linked = np.zeros(len(ids), np.int64), []
    for first, second in _pairs(len(ids)):
        if two_parts:  # pairs inside a part meet in that part's own block
            apart = part[first] != part[second]
            first, second = first[apart], second[apart]
        first, second = linked_pairs(sets, values, first, second, threshold)
        np.add.at(links, first, copies[second])
        np.add.at(links, second, copies[first])
        linked.append((first, second))
    first, second = (np.concatenate(side) for side in zip(*linked))
    return pd.DataFrame({"id": ids, "links": links, "head": ids[groups_of(len(ids), first, second)]})


def document_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its near-duplicate class and number of links."""
    return similar_texts(spark.read.parquet(f"{base_dir}/documents.parquet"))
