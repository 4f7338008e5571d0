"""Runs are compared with a plain search that tries every start and period."""

import hashlib
import random
import re

from courtline.llm.periodic_runs import collapse_runs, run_digests


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_runs(words):
    stretches = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(12, 2 * period):
                stretches.setdefault((start, length), period)  # the smallest period comes first
            start = max(end, start + 1)
    return sorted((s, n, p) for (s, n), p in stretches.items())


def plain_rest(words, runs):
    dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def check(make, texts):
    rows = collapse_runs(make(texts)).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for text, row in zip(texts, rows):
        words = words_of(text)
        runs = plain_runs(words)
        assert [tuple(r) for r in row["runs"]] == runs, text
        assert row["collapsed"] == plain_rest(words, runs)
    return rows


def test_equals_plain_search(make):
    draw, texts = random.Random(3), []
    for _ in range(1500):
        words = [draw.choice("abc"[:draw.randint(1, 3)]) for _ in range(draw.randrange(60))]
        if draw.random() < 0.5 and words:
            part = [draw.choice("abcdef") for _ in range(draw.randint(1, 12))]
            place = draw.randrange(len(words))
            words[place:place] = (part * draw.randint(2, 6))[:draw.randint(1, 50)]
        texts.append(draw.choice([" ", "\n", " \t "]).join(words))
    rows = check(make, texts)
    assert sum(len(r["runs"]) for r in rows) > 500


def test_odd_texts(make, odd_texts):
    check(make, [t for t in odd_texts if len(words_of(t)) < 1000]
          + [" a b" * 6, "a\x85b " * 13, "a b a b " * 9, " x " * 11, " x " * 12])
    assert check(make, []) == []


def test_long_repetitions_take_no_quadratic_time(make):
    # 200,000 equal words, and one sentence that comes back 20,000 times behind new words
    texts = ["a " * 200_000, " ".join(f"{i} the same seven words come back here" for i in range(20_000))]
    one, two = collapse_runs(make(texts)).orderBy("doc_id").collect()
    assert [tuple(r) for r in one["runs"]] == [(0, 200_000, 1)] and one["collapsed"] == "a"
    assert two["runs"] == [] and two["collapsed"] == texts[1]


def test_digests(make):
    texts = ["x " + "a b c " * 5 + "y " + "d " * 15, None, "no runs here"]
    rows = run_digests(make(texts)).orderBy("doc_id").collect()
    lines = "1,15,3\n17,15,1\n"
    assert tuple(rows[0])[1:6] == (2, 1, 15, 3, 5000)
    assert rows[0]["runs_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
    assert rows[0]["collapsed_sha256"] == hashlib.sha256(b"x a b c y d").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(rows[1])[1:] == (0, None, None, None, None, empty, empty)
    assert rows[2]["collapsed_sha256"] == hashlib.sha256(texts[2].encode()).hexdigest()
