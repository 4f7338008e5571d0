"""Encoding and decoding against the tokenizer library itself."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from courtline.llm.bpe import Codec, decode_ids, encode_texts, tokenizer_json


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_random_characters_match_the_library(library):
    codec, draw = Codec(tokenizer_json()), random.Random(4)
    ranges = [(32, 127), (0xa0, 0x250), (1, 0xd800), (0xe000, 0x11000), (0x1f300, 0x1fa00)]
    texts = ["".join(chr(draw.randrange(*draw.choice(ranges))) for _ in range(50)) for _ in range(800)]
    texts += ["<|endoftext|>a <|startoftext|><|endoftext", "don't WE'LL", "́a é", "x" * 3000]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        coded = np.frombuffer(codec.encode(text), "<u4")
        assert coded.tolist() == ids
        assert codec.decode(coded) == library.decode(ids, skip_special_tokens=False)


def test_whole_table(make, odd_texts, library):
    rows = decode_ids(encode_texts(make(odd_texts))).collect()
    assert len(rows) == len(odd_texts)
    for row in rows:
        ids = library.encode(odd_texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
        assert row.id == "x"


def test_empty_table(make):
    assert decode_ids(encode_texts(make([]))).count() == 0


def test_tokenizer_that_keeps_white_space_is_refused():
    with pytest.raises(ValueError, match="white space"):
        Codec(tokenizer_json(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


def test_words_alike_but_for_case_and_closing_marks_are_encoded_once(library):
    codec, seen = Codec(tokenizer_json()), []
    word_ids = codec._word_ids
    codec._word_ids = lambda word: seen.append(word) or word_ids(word)
    texts = ["River river, RIVER. river?! 4river", "École école;", None, "river " + "xqz" * 30]
    coded = codec.encode_all(pa.array(texts)).to_pylist()
    assert [np.frombuffer(c, "<u4").tolist() for c in coded] == [
        library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert seen.count("river") == 2  # once more beside the digit
