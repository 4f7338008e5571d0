"""Small tables that the tests build; every text in them is made up."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, id string, score double, part int"
WORDS = ("river stone lamp orange window garden travel quiet number seven market paper "
         "silver bridge morning engine copper forest letter island").split()


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", "", ",", "."]) for _ in range(words))


@pytest.fixture(scope="session")
def make(spark):
    """A documents table of the given texts; the last columns only have names that
    the operators might use themselves."""
    def table(texts, langs=None):
        rows = [(i, t, langs[i] if langs else None, "x", 0.5, 1) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return table


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, repeated, accented and very long texts."""
    return [None, "", " \n\t", "word", "word", "École d’été — 日本語 😀", prose(1, 20_000), prose(2, 300),
            prose(2, 300), "a\x1cb\x00c", "7" * 5000]
