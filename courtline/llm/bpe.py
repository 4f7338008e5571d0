"""Byte-pair encoding and decoding of whole texts with a public tokenizer file.

Some adjacent byte pairs occur inside no token of the vocabulary, so no merge
can ever join them: the text may be cut there and the fragments encoded on
their own, whatever surrounds them. White space is the most frequent such cut
(the tokenizers handled here drop it), so a text is first cut into chunks;
the words of a chunk are cut again wherever a pair is impossible. Chunks repeat
a lot, so the distinct ones of some megabytes of text are encoded once; nothing is
kept after that.
"""

from __future__ import annotations

import json
import os
import re
import struct
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.batches import text_slices

#: Default tokenizer file below the folder named by TOKENIZER_DIR.
DEFAULT_FILE = "word_bpe_49k.json"
#: Characters of text whose distinct chunks are encoded together (a longer text is alone).
TABLE_CHARS = 4_000_000

#: White space to Python but not to the tokenizer's patterns.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]+")
#: Letters and a closing run of punctuation: the tokenizer takes them for two words.
_LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff"
_PLAIN_CHUNK = re.compile(rf"([{_LETTERS}]+)([.,;:!?|*$%&#]*)")
_PLAIN_PARTS = rf"^(?P<letters>[{_LETTERS}]+)(?P<marks>[.,;:!?|*$%&#]*)$"
#: Shorter words are merged faster whole than searched for places to cut.
CUT_CHARS = 32


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's text, read once where the job is planned."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE),
              encoding="utf-8") as f:
        return f.read()


class _Memo(dict):
    """Remembers ``compute(key)``."""

    def __init__(self, compute):
        super().__init__()
        self._compute = compute

    def __missing__(self, key):
        value = self[key] = self._compute(key)
        return value


class Codec:
    """Encodes and decodes like the tokenizer whose JSON text is given."""

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_str(spec)
        parts = json.loads(spec)
        model = parts["model"]
        self._ids = model["vocab"]
        self._suffix = model.get("end_of_word_suffix") or ""
        # the fragment that ends a word carries the end-of-word mark, the others do not
        self._last = self._library.model
        self._inner = Tokenizer.from_str(json.dumps(
            parts | {"model": model | {"end_of_word_suffix": None}})).model
        added = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self._added = {t: np.array([i], "<u4").tobytes() for t, i in added.items()}
        self._split_added = re.compile("(" + "|".join(map(re.escape, added)) + ")") if added else None
        bare = [t.removesuffix(self._suffix) for t in self._ids]
        self._joinable = {t[i:i + 2] for t in bare for i in range(len(t) - 1)}
        if model["type"] != "BPE" or any("\u0120" in pair for pair in self._joinable):
            raise ValueError("a BPE tokenizer that drops white space is needed")
        self._tokens = np.empty(max([*self._ids.values(), *added.values()]) + 1, dtype=object)
        for token, i in [*self._ids.items(), *added.items()]:
            self._tokens[i] = token
        self._chunks = _Memo(self._encode_chunk)
        # how the tokenizer spells the bytes of letters beyond ASCII
        self._as_bytes = {c: self._library.pre_tokenizer.pre_tokenize_str(chr(c))[0][0]
                          for c in range(0xc0, 0x100) if chr(c).isalpha()}

    def encode(self, text: str | None) -> bytes:
        """Token ids of the whole text as little-endian unsigned 32-bit numbers."""
        if not text:
            return b""
        if self._split_added and len(parts := self._split_added.split(text)) > 1:
            return b"".join(self._added[p] if i % 2 else self.encode(p)
                            for i, p in enumerate(parts))
        words = _WHITE_SPACE.split(text) if _SEPARATORS.search(text) else text.split()
        return b"".join(map(self._chunks.__getitem__, words))

    def encode_all(self, texts: pa.StringArray) -> pa.BinaryArray:
        """:meth:`encode` of many texts; a null text counts as empty."""
        texts = texts.fill_null("")
        # texts that white space alone doesn't part into chunks are encoded one by one
        special = pc.match_substring_regex(texts, "|".join(
            [_SEPARATORS.pattern, *([self._split_added.pattern] if self._split_added else [])]))
        split = pc.utf8_split_whitespace(pc.if_else(special, "", texts))
        chunks = split.values.dictionary_encode()
        coded = self._encode_chunks(chunks.dictionary)
        joined = pc.binary_join(pa.ListArray.from_arrays(split.offsets, coded.take(chunks.indices)), b"")
        if pc.any(special).as_py():
            joined = pc.replace_with_mask(joined, special, pa.array(
                [self.encode(t) for t in texts.filter(special).to_pylist()], pa.binary()))
        self._chunks.clear()
        return joined

    def decode(self, ids: np.ndarray) -> str:
        """The text the tokenizer itself makes of the ids, special tokens included."""
        if self._library.decoder is not None:
            return self._library.decode(ids.tolist(), skip_special_tokens=False)
        return " ".join(self._tokens[ids].tolist())

    def _encode_chunks(self, chunks: pa.StringArray) -> pa.BinaryArray:
        """:meth:`_encode_chunk` of many; words that differ in case or closing marks only
        are encoded once."""
        parts = pc.extract_regex(chunks, _PLAIN_PARTS)
        plain = parts.is_valid()
        letters, marks = (a.dictionary_encode() for a in parts.filter(plain).flatten())
        words = pc.utf8_lower(letters.dictionary).dictionary_encode()
        coded = self._encode_words(words.dictionary.to_pylist()).take(words.indices).take(letters.indices)
        closing = pa.array([self._chunks[m] if m else b"" for m in marks.dictionary.to_pylist()], pa.binary())
        coded = pc.binary_join_element_wise(coded, closing.take(marks.indices), b"")
        others = pa.array([self._chunks[c] for c in chunks.filter(pc.invert(plain)).to_pylist()], pa.binary())
        # each chunk's place among the plain ones, or behind them among the others
        there = plain.to_numpy(zero_copy_only=False)
        place = np.where(there, np.cumsum(there) - 1, len(coded) + np.cumsum(~there) - 1)
        return pa.concat_arrays([coded, others]).take(pa.array(place))

    def _encode_words(self, words: list[str]) -> pa.BinaryArray:
        """Token ids of words of lower-case letters."""
        ids, ends = [], [0]
        for word in words:
            ids += self._word_ids(word if word.isascii() else word.translate(self._as_bytes))
            ends.append(len(ids))
        return pa.Array.from_buffers(pa.binary(), len(words), [
            None, pa.py_buffer(np.array(ends, np.int32) * 4), pa.py_buffer(np.array(ids, "<u4"))])

    def _encode_chunk(self, chunk: str) -> bytes:
        plain = _PLAIN_CHUNK.fullmatch(chunk)
        if not plain:
            clean = self._library.normalizer.normalize_str(chunk)
            words = self._library.pre_tokenizer.pre_tokenize_str(clean)
            return b"".join([self._encode_word(w) for w, _ in words])
        letters, marks = plain.groups()
        if marks and letters:
            return self._chunks[letters] + self._chunks[marks]
        word = letters.lower()
        return self._encode_word(word if word.isascii() else word.translate(self._as_bytes))

    def _encode_word(self, word: str) -> bytes:
        ids = self._word_ids(word)
        return struct.pack(f"<{len(ids)}I", *ids)

    def _word_ids(self, word: str) -> list[int]:
        ids, start = [], 0
        if len(word) > CUT_CHARS and not self._joinable.issuperset(map(add, word, word[1:])):
            for cut in range(1, len(word)):
                if word[cut - 1:cut + 1] not in self._joinable:
                    ids += [t.id for t in self._inner.tokenize(word[start:cut])]
                    start = cut
        return ids + [t.id for t in self._last.tokenize(word[start:])]


_codecs: dict[int, Codec] = {}


def worker_codec(spec) -> Codec:
    """The codec of a broadcast tokenizer text, built once per Python worker."""
    if spec.value not in _codecs:
        _codecs.clear()
        _codecs[spec.value] = Codec(spec.value)
    return _codecs[spec.value]


def encode_texts(df: DataFrame, tokenizer: str | None = None, text: str = "text",
                 ids: str = "token_ids") -> DataFrame:
    """Add the token ids (array of int) of every whole text.

    ``tokenizer`` is the path of a tokenizer file. A null or empty text has no
    tokens. Rows are encoded where they lie, without a shuffle.
    """
    spec = df.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        codec = worker_codec(spec)
        coded = pa.concat_arrays([pa.array([], pa.binary()), *(
            codec.encode_all(texts[rows]) for rows in text_slices(texts, TABLE_CHARS))])
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(coded).to_numpy() // 4)])
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(coded)], coded), b"")[0].as_buffer()
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                        pa.array(np.frombuffer(joined or b"", "<i4")))

    return df.withColumn(ids, encode(F.col(text)))


def decode_ids(df: DataFrame, tokenizer: str | None = None, ids: str = "token_ids",
               text: str = "decoded") -> DataFrame:
    """Add the text the tokenizer makes of each row's ids (null ids: empty text)."""
    spec = df.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        codec = worker_codec(spec)
        return pa.array([codec.decode(r.values.to_numpy()) if r.is_valid else "" for r in rows],
                        pa.string())

    return df.withColumn(text, decode(F.col(ids)))


def token_digests(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text of every document, to
    compare encodings without storing them: doc_id, n_tokens, ids_sha256,
    decoded_sha256."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    coded = decode_ids(encode_texts(documents, tokenizer), tokenizer)
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256)
        .alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
