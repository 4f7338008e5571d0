"""Score the quality of whole texts with a small network over word vectors.

Random indexing gives every token a sparse random index vector; a token's word
vector is the sum of the index vectors seen next to it, so tokens used alike get
similar vectors without a factorised matrix. A text is the mean vector of its
tokens. Each white-space chunk, or piece of a long one, counts as two tokens: its letters in lower case,
if the sample has them, and its shape (case, digits, punctuation), which every
text in any language has. A chunk that repeats the one before it counts as a
repetition instead. A two-layer network turns the mean into a score, and a
temperature fitted on texts it has not seen makes the score a probability.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.batches import small_batches

#: Labelled texts learned from (about), and the most bytes of one of them: the
#: sample fits the process that plans the job.
SAMPLE_TEXTS, SAMPLE_BYTES = 6000, 50_000
#: Length of a word vector, non-zero places of an index vector, words of context.
SIZE, PLACES, WINDOW = 64, 2, 2
#: Texts of the sample that must have a token, and the most tokens kept.
LEAST_TEXTS, MOST_TOKENS = 5, 30_000
HIDDEN, EPOCHS, BATCH, STEP, DECAY = 32, 30, 64, 0.003, 1e-4
#: Characters in a piece of a long chunk, and distinct pieces a worker remembers.
PIECE_CHARS, MEMO_CHUNKS = 24, 100_000

_SHAPES = [(re.compile(p), r) for p, r in (
    (r"[^\W\d_A-Z]+", "a"), (r"[A-Z]+", "A"), (r"\d+", "0"), (r"([^\w\s])\1{2,}", r"\1\1\1"))]


#: Stands for a chunk equal to the one before; no chunk has a space.
_REPEATED = "# again"


def chunks_of(text: str) -> list[str]:
    chunks = text.split()
    if max(map(len, chunks), default=0) > PIECE_CHARS:
        chunks = [c[i:i + PIECE_CHARS] for c in chunks for i in range(0, len(c), PIECE_CHARS)]
    return chunks[:1] + [c if c != before else _REPEATED
                         for before, c in zip(chunks, chunks[1:])]


def tokens(chunk: str) -> tuple[str, str]:
    """A chunk's letters in lower case, and its shape."""
    if chunk.isalpha() and chunk.islower():
        return chunk, "#a"
    shape = chunk
    for pattern, mark in _SHAPES:
        shape = pattern.sub(mark, shape)
    return "".join(filter(str.isalpha, chunk)).lower(), "#" + shape


@dataclass
class QualityModel:
    """``score`` works on whole texts; ``vocabulary`` maps a token to its row in ``vectors``."""

    vocabulary: dict[str, int]
    vectors: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0
    _memo: dict[str, int] = field(default_factory=dict)

    @classmethod
    def learn(cls, texts: list[str], labels: list[int], seed: int = 0) -> QualityModel:
        """Fit vectors, network and temperature. Texts of one label only (or none)
        give a model that returns that label's share (or 0.5) for every text."""
        seen = Counter()
        for text in texts:
            seen.update({t for chunk in set(chunks_of(text)) for t in tokens(chunk)})
        kept = sorted((t for t, n in seen.items() if n >= LEAST_TEXTS),
                      key=lambda t: (-seen[t], t))[:MOST_TOKENS]
        model = cls({t: i + 1 for i, t in enumerate(kept)},  # 0: not in the vocabulary
                    np.zeros((len(kept) + 1, SIZE), np.float32), [])
        model.vectors = _random_indexing([model._rows(t) for t in texts], kept)
        y = np.array(labels, np.float64)
        share = y.mean() if len(y) else 0.5
        if share in (0, 0.5, 1) and len(set(labels)) < 2:
            model.layers = [np.zeros((SIZE, 1)), np.zeros(1), np.zeros((1, 1)),
                            np.array([np.log((share + 1e-3) / (1 - share + 1e-3))])]
            return model
        x = np.array([model.pooled(t) for t in texts])
        model._memo = {}  # not needed where the model is sent to
        order = np.random.default_rng(seed).permutation(len(y))
        unseen, learned = order[:len(y) // 5], order[len(y) // 5:]
        model.layers = _train(x[learned], y[learned], seed)
        if len(unseen):
            logits = model._logits(x[unseen])
            model.temperature = min(np.geomspace(1, 8, 60), key=lambda t: float(np.mean(
                np.logaddexp(0, logits / t) - y[unseen] * logits / t)))
        return model

    def _rows(self, text: str) -> np.ndarray:
        """Rows of a text's tokens in their order: letters, shape, letters, shape, ..."""
        chunks = chunks_of(text)
        for chunk in set(chunks).difference(self._memo):
            letters, shape = (self.vocabulary.get(t, 0) for t in tokens(chunk))
            self._memo[chunk] = letters << 32 | shape
        both = np.fromiter(map(self._memo.__getitem__, chunks), np.int64, len(chunks))
        rows = np.column_stack([both >> 32, both & 0xFFFFFFFF]).ravel()
        if len(self._memo) > MEMO_CHUNKS:
            self._memo.clear()
        return rows

    def pooled(self, text: str) -> np.ndarray:
        """Mean vector of a text's letters and shapes; zeros if it has none."""
        counts = np.bincount(self._rows(text))
        rows = np.flatnonzero(counts)
        return counts[rows] @ self.vectors[rows] / max(counts.sum(), 1)

    def _logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return (np.tanh(x @ w1 + b1) @ w2 + b2)[:, 0]

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        """Probability of label 1 for each text; a null text counts as empty."""
        x = np.array([self.pooled(t or "") for t in texts]).reshape(-1, SIZE)
        return 1 / (1 + np.exp(-np.clip(self._logits(x) / self.temperature, -50, 50)))


def _random_indexing(texts: list[np.ndarray], kept: list[str]) -> np.ndarray:
    """Word vectors of unit length: the index vectors around each token, summed."""
    places = np.zeros((len(kept) + 1, PLACES), np.int64)
    signs = np.zeros((len(kept) + 1, PLACES))
    for i, token in enumerate(kept):
        drawn = np.random.default_rng(zlib.crc32(token.encode()))
        places[i + 1] = drawn.choice(SIZE, PLACES, replace=False)
        signs[i + 1] = drawn.choice([-1, 1], PLACES)
    total = np.zeros((len(kept) + 1) * SIZE)
    # zeros between the texts keep their contexts apart
    gap = np.zeros(2 * WINDOW + 1, np.int64)
    for start in range(0, len(texts), 500):
        rows = np.concatenate([gap, *(p for text in texts[start:start + 500] for p in (text, gap))])
        for offset in range(1, 2 * WINDOW + 1):
            for word, near in ((rows[:-offset], rows[offset:]), (rows[offset:], rows[:-offset])):
                for j in range(PLACES):
                    total += np.bincount(word * SIZE + places[near, j], signs[near, j], len(total))
    vectors = total.reshape(-1, SIZE)
    vectors[0] = 0
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
            ).astype(np.float32)


def _train(x: np.ndarray, y: np.ndarray, seed: int) -> list[np.ndarray]:
    """Two layers by mini-batch gradient descent with running moments (Adam)."""
    draw = np.random.default_rng(seed)
    mean, spread = x.mean(0), x.std(0) + 1e-6
    x = (x - mean) / spread
    layers = [draw.normal(0, SIZE ** -0.5, (SIZE, HIDDEN)), np.zeros(HIDDEN),
              draw.normal(0, HIDDEN ** -0.5, (HIDDEN, 1)), np.zeros(1)]
    first, second, step = [0.0] * 4, [0.0] * 4, 0
    for _ in range(EPOCHS):
        order = draw.permutation(len(y))
        for start in range(0, len(y), BATCH):
            xb, yb = x[order[start:start + BATCH]], y[order[start:start + BATCH]]
            w1, b1, w2, b2 = layers
            hidden = np.tanh(xb @ w1 + b1)
            error = (1 / (1 + np.exp(-(hidden @ w2 + b2))) - yb[:, None]) / len(yb)
            back = error @ w2.T * (1 - hidden ** 2)
            slopes = [xb.T @ back + DECAY * w1, back.sum(0), hidden.T @ error + DECAY * w2,
                      error.sum(0)]
            step += 1
            for i, slope in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope ** 2
                layers[i] = layers[i] - STEP * (first[i] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    w1, b1, w2, b2 = layers
    return [w1 / spread[:, None], b1 - mean / spread @ w1, w2, b2]


def learn_quality(documents: DataFrame, labels: DataFrame, key: str = "doc_id",
                  text: str = "text", label: str = "quality",
                  sample_texts: int = SAMPLE_TEXTS) -> QualityModel:
    """A model of ``labels[label]`` (0 or 1) learned from the texts of about
    ``sample_texts`` labelled rows; rows without text or label are not used."""
    usable = labels.where(F.col(label).isNotNull()).select(key, label)
    share = min(1.0, sample_texts / max(usable.count(), 1))
    drawn = usable.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < share * (1 << 20))
    # the drawn labels are bounded by sample_texts, so the texts needn't be shuffled
    sample = (documents.select(key, text).where(F.octet_length(text) <= SAMPLE_BYTES)
              .join(F.broadcast(drawn), key).select(text, label).toPandas())
    return QualityModel.learn(sample[text].tolist(), sample[label].astype(int).tolist())


def score_quality(df: DataFrame, model: QualityModel, text: str = "text",
                  score: str = "quality_score") -> DataFrame:
    """Add the probability (0 to 1) that a whole text is of label 1. A null or empty
    text gets the score of a text without words."""
    small_batches(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(t.as_py() for t in texts), pa.float64())

    return df.withColumn(score, scored(F.col(text)))


def document_quality(spark: SparkSession, base_dir: str, folds: int = 3) -> DataFrame:
    """The quality of every document, learned from the labels of all folds but one:
    doc_id, held_out (in that fold), score and predicted (1 from a score of 0.5)."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 1
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    scored = score_quality(documents, learn_quality(documents, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"),
                         F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))
