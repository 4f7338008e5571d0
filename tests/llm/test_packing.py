"""Packing: every token once, full sequences, little padding."""

from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st

from courtline.llm.bpe import Codec, tokenizer_json
from courtline.llm.packing import pack_documents, piece_lengths
from tests.llm.conftest import prose


@given(st.integers(1, 50_000), st.integers(16, 4096))
def test_pieces_cover_a_document(tokens, capacity):
    lengths = piece_lengths(tokens, capacity)
    assert sum(lengths) == tokens
    assert all(0 < n <= capacity for n in lengths)


def test_every_token_lies_in_one_piece(make, odd_texts):
    texts = odd_texts + [prose(i, 10 + 7 * i) for i in range(150)]
    pieces = pack_documents(make(texts).coalesce(2), capacity=512).collect()
    codec, documents, sequences = Codec(tokenizer_json()), defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.token_ids) == 4 * p.length
        documents[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    assert len(documents) == len(texts)
    for doc, parts in documents.items():
        parts.sort(key=lambda p: p.start)
        ids = b"".join(p.token_ids for p in parts)
        assert ids == codec.encode(texts[doc]) + (1).to_bytes(4, "little")
        assert {p.doc_tokens for p in parts} == {len(ids) // 4}
        assert [p.start for p in parts] == [sum(q.length for q in parts[:i]) for i in range(len(parts))]
    tokens = 0
    for parts in sequences.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == [sum(q.length for q in parts[:i]) for i in range(len(parts))]
        assert sum(p.length for p in parts) <= 512
        tokens += sum(p.length for p in parts)
    assert tokens >= 0.97 * 512 * (len(sequences) - 2)  # one open sequence for each partition


def test_empty_table(make):
    assert pack_documents(make([])).count() == 0
