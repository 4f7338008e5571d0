"""Pack tokenized documents into fixed-length training sequences.

Harmonic packing: a piece longer than ``capacity / (k + 1)`` and not longer than
``capacity / k`` is of class k, and every sequence of class k takes exactly k
such pieces. Which sequence a piece joins depends only on how many pieces of its
class came before it, so every worker fills its own sequences as it reads its
documents, without a shuffle and without knowing the others.

Pieces far below their class's limit would leave padding, so documents are cut
to fit: full sequences first, then pieces at a class limit until what is left
wastes little. The sequences a worker has not filled when its input ends are
joined end to end, so each worker pads one sequence at most.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.llm.batches import small_batches, text_slices
from courtline.llm.bpe import TABLE_CHARS, tokenizer_json, worker_codec

CAPACITY = 2048
#: Id that ends each document.
END_ID = 1
#: Tokens of padding a sequence may have by its class, as a share of its length.
SPARE_SHARE = 1 / 64
#: Pieces of at most this share of a sequence are not cut again.
SMALLEST_CUT = 1 / 16
#: Pieces sent to Spark at once.
BATCH_PIECES = 4096


def piece_lengths(tokens: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths a document of ``tokens`` tokens is cut into, in order."""
    lengths = [capacity] * (tokens // capacity)
    left = tokens % capacity
    while left:
        per_sequence = capacity // left
        if (left <= capacity * SMALLEST_CUT
                or capacity - per_sequence * left <= capacity * SPARE_SHARE):
            lengths.append(left)
            break
        lengths.append(capacity // (per_sequence + 1))
        left -= lengths[-1]
    return lengths


class _Sequences:
    """Numbers and emits the sequences of one worker; a piece is
    (document, start, ids as bytes, tokens of the document)."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list[tuple]] = defaultdict(list)
        self.rows: list[tuple] = []

    def add(self, piece: tuple) -> None:
        per_sequence = self.capacity // (len(piece[2]) // 4)
        waiting = self.open[per_sequence]
        waiting.append(piece)
        if len(waiting) == per_sequence:
            self.emit(self.open.pop(per_sequence))

    def emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            self.rows.append((doc, start, len(ids) // 4, ids, total, self.next_id, offset))
            offset += len(ids) // 4
        self.next_id += 1

    def close(self) -> None:
        """Join what is left end to end, cutting pieces where a sequence is full."""
        room, pieces = self.capacity, []
        for doc, start, ids, total in (p for c in sorted(self.open) for p in self.open[c]):
            while ids:
                part, ids = ids[:4 * room], ids[4 * room:]
                pieces.append((doc, start, part, total))
                start += len(part) // 4
                room -= len(part) // 4
                if not room:
                    self.emit(pieces)
                    room, pieces = self.capacity, []
        if pieces:
            self.emit(pieces)
        self.open.clear()


def pack_documents(df: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY,
                   end_id: int = END_ID, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a document: ``key``, start (tokens of the document
    before it), length, token_ids (little-endian unsigned 32-bit numbers),
    doc_tokens, sequence_id and offset in the sequence.

    A document is its text's tokens and ``end_id``; a null or empty text is
    ``end_id`` alone. Repeated rows are packed like any others; no rows give no
    pieces. Other columns of ``df`` are not carried, so their names don't matter.
    """
    small_batches(df.sparkSession)
    spec = df.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))
    end = end_id.to_bytes(4, "little")
    schema = T.StructType([
        T.StructField(key, df.schema[key].dataType), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("token_ids", T.BinaryType()),
        T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_codec(spec)
        # ids of different workers can't meet: the upper bits are the partition's number
        sequences = _Sequences(capacity, TaskContext.get().partitionId() << 33)
        arrow = None

        def flush() -> pa.RecordBatch:
            columns = list(zip(*sequences.rows))
            sequences.rows = []
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, arrow.types)], schema=arrow)

        for batch in batches:
            arrow = arrow or pa.schema([
                (key, batch.schema.field(0).type), ("start", pa.int64()), ("length", pa.int64()),
                ("token_ids", pa.binary()), ("doc_tokens", pa.int64()),
                ("sequence_id", pa.int64()), ("offset", pa.int64())])
            for rows in text_slices(batch.column(1), TABLE_CHARS):
                docs = batch.column(0)[rows].to_pylist()
                for doc, coded in zip(docs, codec.encode_all(batch.column(1)[rows])):
                    ids = coded.as_py() + end
                    start, total = 0, len(ids) // 4
                    for length in piece_lengths(total, capacity):
                        sequences.add((doc, start, ids[4 * start:4 * (start + length)], total))
                        start += length
                    if len(sequences.rows) >= BATCH_PIECES:
                        yield flush()
        sequences.close()
        if sequences.rows:
            yield flush()

    return df.select(key, text).mapInArrow(pack, schema)


def packed_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed, with a checksum in place of each piece's ids:
    doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    return pack_documents(documents).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")
