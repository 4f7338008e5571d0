"""Tell the language of whole texts with one Bloom filter for all languages.

Every slot of the filter holds a bit mask of languages. An n-gram's slots, ANDed,
give all the languages that contain it in one lookup. A text's n-grams are
counted for each language by its bit, the count expected from false positives is
taken off, and the language with the largest share wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.batches import small_batches

UNKNOWN = "und"
#: Letters in an n-gram.
GRAM = 4
#: Slots of the filter as a power of two, and slots set for an n-gram.
SLOT_BITS, HASHES = 20, 2
#: Texts learned from for each language, and the most bytes of one of them: with
#: all languages together the sample fits the process that plans the job.
SAMPLE_TEXTS, SAMPLE_BYTES = 1000, 50_000
#: An n-gram counts as a language's own from this many occurrences in a million,
#: if no other language has it this many times as often.
LEAST_PER_MILLION, TIMES_RARER = 5, 20

_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
_letters = None


def grams(text: str) -> np.ndarray:
    """Hashes of the letter n-grams of a whole text; runs of anything but letters
    count as one space, and no letter gives no n-gram."""
    global _letters
    if _letters is None:
        _letters = np.array([chr(c).isalpha() for c in range(0x110000)])
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(_letters[codes], codes, 0)
    codes = codes[1:][(codes[1:] != 0) | (codes[:-1] != 0)].astype(np.uint64)
    if len(codes) < 2:
        return np.empty(0, np.uint64)
    codes = np.concatenate([np.zeros(1, np.uint64), codes, np.zeros(GRAM - 2, np.uint64)])
    hashed = codes[:len(codes) - GRAM + 1].copy()
    for i in range(1, GRAM):
        hashed = hashed * np.uint64(0x100000001B3) + codes[i:len(codes) - GRAM + 1 + i]
    return hashed


@dataclass
class LanguageFilter:
    """``slots[w]`` holds the masks of languages 64 w to 64 w + 63."""

    languages: list[str]
    slots: np.ndarray

    @classmethod
    def learn(cls, texts: list[str], languages: list[str]) -> LanguageFilter:
        """From labelled texts; no texts give a filter that knows no language."""
        names = sorted(set(languages))
        slots = np.zeros((len(names) // 64 + 1, 1 << SLOT_BITS), np.uint64)
        if not names:
            return cls(names, slots)
        # one language's n-grams at a time: only the distinct ones are kept
        found = [np.unique(np.concatenate([grams(t) for t, own in zip(texts, languages) if own == name]),
                           return_counts=True) for name in names]
        every, rates = np.unique(np.concatenate([values for values, _ in found])), []
        for values, counts in found:
            rate = np.zeros(len(every), np.float32)
            rate[np.searchsorted(every, values)] = counts * (1e6 / max(counts.sum(), 1))
            rates.append(rate)
        most = np.max(rates, axis=0)
        for i, rate in enumerate(rates):
            own = every[(rate >= LEAST_PER_MILLION) & (rate * TIMES_RARER >= most)]
            for multiplier in _MULTIPLIERS[:HASHES]:
                slots[i // 64, _slot(own, multiplier)] |= np.uint64(1 << i % 64)
        return cls(names, slots)

    def __post_init__(self):
        self._chance = np.array([
            np.mean((self.slots[i // 64] >> np.uint64(i % 64)) & np.uint64(1)) ** HASHES
            for i in range(len(self.languages))])

    def predict(self, text: str | None) -> tuple[str, float, float]:
        """Language, its share of the n-grams that any language contains, and its
        share of all n-grams of the text."""
        found = grams(text or "")
        if not len(found) or not self.languages:
            return UNKNOWN, 0.0, 0.0
        places = [_slot(found, m) for m in _MULTIPLIERS[:HASHES]]
        counts = []
        for word in range(len(self.slots)):
            masks = np.bitwise_and.reduce([self.slots[word][p] for p in places])
            counts += [np.count_nonzero(masks & np.uint64(1 << bit))
                       for bit in range(min(64, len(self.languages) - 64 * word))]
        true = (np.array(counts) - self._chance * len(found)) / (1 - self._chance)
        true = np.maximum(true, 0)
        best = int(np.argmax(true))
        return self.languages[best], float(true[best] / max(true.sum(), 1)), float(true[best] / len(found))


def _slot(hashed: np.ndarray, multiplier: np.uint64) -> np.ndarray:
    return ((hashed ^ hashed >> np.uint64(29)) * multiplier) >> np.uint64(64 - SLOT_BITS)


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang",
                    sample_texts: int = SAMPLE_TEXTS) -> LanguageFilter:
    """A filter learned from a sample of up to about ``sample_texts`` labelled texts
    for each language. Rows without a text or label are not used, and a repeated text
    counts once."""
    usable = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()
                            & (F.octet_length(text) <= SAMPLE_BYTES))
    sizes = {r[0]: max(r[1], 1) for r in usable.groupBy(lang).agg(
        F.approx_count_distinct(F.xxhash64(text))).collect()}
    chance = F.lit(0.0)
    for name, rows in sizes.items():
        chance = F.when(F.col(lang) == name, min(1.0, sample_texts / rows)).otherwise(chance)
    # the text decides, so the sample is the same however the table is partitioned
    drawn = F.pmod(F.xxhash64(text), F.lit(1 << 20)) < chance * (1 << 20)
    sample = usable.where(drawn).select(text, lang).distinct().toPandas().sort_values([lang, text])
    return LanguageFilter.learn(sample[text].tolist(), sample[lang].tolist())


def identify_languages(df: DataFrame, known: LanguageFilter, text: str = "text",
                       lang: str = "lang_pred", score: str = "lang_score",
                       share: str = "lang_share") -> DataFrame:
    """Add the language of every whole text, a score from 0 to 1 against the other
    languages, and the share (0 to 1) of all the text's n-grams that are the
    language's own: it is small for a text in a language that was not learned.

    A text that is null or has no letter is ``und`` with score and share 0, and so is
    every text if ``known`` has learned nothing. A text without any n-gram of a learned
    language gets the first of them, also with score and share 0. Columns that already
    have these names are replaced.
    """
    small_batches(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(known)

    @F.arrow_udf("lang string, score double, share double")
    def identify(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()),
             pa.array([f[1] for f in found], pa.float64()),
             pa.array([f[2] for f in found], pa.float64())], ["lang", "score", "share"])

    found = identify(F.col(text))
    return df.withColumns({lang: found["lang"], score: found["score"], share: found["share"]})


def document_languages(spark: SparkSession, base_dir: str, folds: int = 5) -> DataFrame:
    """The language of every document, learned from the labels of all folds but
    one: doc_id, held_out (in that fold), lang_pred, score."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    known = learn_languages(documents.where(~held_out))
    return identify_languages(documents.select("doc_id", "text"), known).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
