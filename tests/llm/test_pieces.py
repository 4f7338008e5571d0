import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from courtline.llm import pieces
from courtline.llm.pieces import decode_pieces, encode_pieces, piece_digests


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_FILE))


def coded(make, texts):
    rows = decode_pieces(encode_pieces(make(texts))).orderBy("doc_id").collect()
    return [r["piece_ids"] for r in rows], [r["decoded"] for r in rows]


def test_ids_and_texts_equal_the_library(make, odd_texts, library, monkeypatch):
    monkeypatch.setattr(pieces, "TABLE_CHARS", 1000)
    draw = random.Random(1)
    # made up: spaces and literal markers in every position
    texts = odd_texts + ["".join(draw.choice(" ▁ab\né<s>") for _ in range(draw.randrange(30)))
                         for _ in range(500)]
    ids, decoded = coded(make, texts)
    assert ids == library.encode([t or "" for t in texts], add_eos=True)
    assert decoded == library.decode(ids)


def test_no_rows_and_null_ids(spark, make):
    assert coded(make, []) == ([], [])
    nulls = spark.createDataFrame([(1, None)], "doc_id long, piece_ids array<int>")
    assert decode_pieces(nulls).first()["decoded"] == ""


def test_digests_describe_ids_and_text(spark, library, odd_dir):
    import hashlib
    texts = {r["doc_id"]: r["text"] or "" for r in
             spark.read.parquet(f"{odd_dir}/documents.parquet").dropDuplicates(["doc_id"]).collect()}
    repeated = (spark.read.parquet(f"{odd_dir}/documents.parquet").groupBy("doc_id").count()
                .where("count > 1").select("doc_id"))
    rows = piece_digests(spark, odd_dir).join(repeated, "doc_id", "left_anti").collect()
    assert rows
    for row in rows:
        ids = library.encode(texts[row["doc_id"]], add_eos=True)
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest()
