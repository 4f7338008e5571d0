"""SentencePiece encoding and decoding of whole texts through a table of distinct words.

SentencePiece writes every space as a marker. In the models handled here no piece has
a marker behind another character, so a text may be cut in front of each run of
markers, and every marked word gets the same ids wherever it stands. A worker lists the
distinct marked words of some megabytes of text, has the library segment each of them
once, and joins the ids back by the words' positions.
"""

from __future__ import annotations

import itertools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.batches import row_slices, text_slices

#: Default model file below the folder named by TOKENIZER_DIR.
DEFAULT_FILE = "piece_bpe_32k.model"
#: Characters of text that share one table of distinct words (a longer text has its own).
TABLE_CHARS = 4_000_000
#: Ids decoded by one call of the library.
DECODED_IDS = 1_000_000

_MARKER = "▁"


def model_bytes(path: str | None = None) -> bytes:
    """The model file's content, read once where the job is planned."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE), "rb") as f:
        return f.read()


class PieceCodec:
    """Encodes and decodes like the SentencePiece model whose file content is given."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self._library = SentencePieceProcessor(model_proto=model)
        pieces = map(self._library.id_to_piece, range(self._library.get_piece_size()))
        if any(_MARKER in piece.lstrip(_MARKER) for piece in pieces):
            raise ValueError("a model is needed whose pieces can't cross from one word to the next")
        if self._library.encode("ﬁ  x ", out_type=str) != self._library.encode(
                f"ﬁ{_MARKER}{_MARKER}x{_MARKER}", out_type=str) or self._library.decode(
                self._library.encode("ﬁ  x ")) != "ﬁ  x ":
            raise ValueError("a model is needed that keeps texts as they are")
        self.end_id = self._library.eos_id()

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """The ids of every text and the end id; a null text counts as empty."""
        words, counts = _marked_words(texts.fill_null(""))
        words = words.dictionary_encode()
        table = words.dictionary.to_pylist()
        segmented = self._library.encode(table, num_threads=1)
        if "" in table:  # the library doesn't mark an empty text
            segmented[table.index("")] = [self._library.piece_to_id(_MARKER)]
        ids = pa.array([*segmented, [self.end_id]], pa.list_(pa.int32()))
        ends = np.cumsum(counts)
        places = np.insert(words.indices.to_numpy(), ends, len(table))
        joined = ids.take(pa.array(places))
        return pa.ListArray.from_arrays(
            joined.offsets.take(pa.array(np.append(0, ends + np.arange(1, len(ends) + 1)))),
            joined.values)

    def decode(self, ids: pa.ListArray) -> list[str]:
        """The text the library makes of each list of ids; null gives an empty text."""
        ids = ids.fill_null([])
        numbers = ids.values.to_numpy()
        return self._library.decode([numbers[a:b].tolist() for a, b in itertools.pairwise(
            ids.offsets.to_numpy())], num_threads=1)


def _marked_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """All marked words in order, without their first marker and with spaces for the
    others, and how many each text has."""
    split = pc.split_pattern(pc.replace_substring(texts, _MARKER, " "), " ")
    words, ends = split.values, split.offsets.to_numpy()[1:]
    empty = pc.binary_length(words).to_numpy() == 0
    kept = ~empty
    # spaces at the end are a word of their own, but an empty text has none
    kept[ends[pc.binary_length(texts).to_numpy() > 0] - 1] = True
    places = np.flatnonzero(kept)
    starts = np.append(0, ends)[np.searchsorted(ends, places, "right")]
    spaces = places - np.maximum(np.append(0, places[:-1] + 1), starts)
    counts = np.diff(np.searchsorted(places, ends), prepend=0)
    words, more = words.take(pa.array(places)), spaces > 0
    if more.any():
        words = pc.replace_with_mask(words, pa.array(more), pa.array(
            [" " * n + w.as_py() for n, w in zip(spaces[more].tolist(), words.filter(pa.array(more)))],
            words.type))
    return words, counts


_codecs: dict[bytes, PieceCodec] = {}


def _worker_codec(model) -> PieceCodec:
    """The codec of a broadcast model, built once per Python worker."""
    if model.value not in _codecs:
        _codecs.clear()
        _codecs[model.value] = PieceCodec(model.value)
    return _codecs[model.value]


def encode_pieces(df: DataFrame, model: str | None = None, text: str = "text",
                  ids: str = "piece_ids") -> DataFrame:
    """Add the ids (array of int) of every whole text, the end id last.

    ``model`` is the path of a model file. A null or empty text is the end id alone.
    Rows are encoded where they lie, without a shuffle; a column that already has the
    name ``ids`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model_bytes(model))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        codec = _worker_codec(shared)
        parts = [codec.encode(texts[rows]) for rows in text_slices(texts, TABLE_CHARS)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return df.withColumn(ids, encode(F.col(text)))


def decode_pieces(df: DataFrame, model: str | None = None, ids: str = "piece_ids",
                  text: str = "decoded") -> DataFrame:
    """Add the text the model makes of each row's ids (null ids: empty text)."""
    shared = df.sparkSession.sparkContext.broadcast(model_bytes(model))

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        codec = _worker_codec(shared)
        sizes = rows.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        return pa.array([t for part in row_slices(sizes, DECODED_IDS)
                         for t in codec.decode(rows[part])], pa.string())

    return df.withColumn(text, decode(F.col(ids)))


def piece_digests(spark: SparkSession, base_dir: str, model: str | None = None) -> DataFrame:
    """Number of ids and digests of ids and decoded text of every document, to compare
    encodings without storing them: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    coded = decode_pieces(encode_pieces(documents, model), model)
    return coded.select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
