"""The similarity join against a comparison of all pairs."""

import numpy as np

from courtline.llm import similarity_join
from courtline.operators.graph import linked_groups
from courtline.llm.similarity_join import groups_of, least_matches, ngrams, similar_texts
from tests.llm.conftest import prose


def _edited(text, edits, seed):
    draw, words = np.random.default_rng(seed), text.split()
    for place in draw.choice(len(words), edits, replace=False):
        words[place] = f"new{draw.integers(1000)}"
    return " ".join(words)


def _by_all_pairs(texts):
    sets = [set(ngrams(t or "").tolist()) for t in texts]
    pairs = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and sets[j]
             and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    first, second = (np.array([p[k] for p in pairs], int) for k in (0, 1))
    return np.bincount(np.r_[first, second], minlength=len(sets)), groups_of(len(sets), first, second)


def _check(make, texts):
    links, classes = _by_all_pairs(texts)
    rows = {r.doc_id: r for r in similar_texts(make(texts)).collect()}
    assert len(rows) == len(texts)
    assert [rows[i].links for i in range(len(texts))] == links.tolist()
    assert [rows[i].class_id for i in range(len(texts))] == classes.tolist()


def test_all_links_are_found(make, odd_texts, monkeypatch):
    monkeypatch.setattr(similarity_join, "BLOCK_SETS", 40)  # the large group needs many blocks
    texts = odd_texts + [_edited(prose(50, 250), n % 14, n) for n in range(150)]
    texts += [_edited(prose(seed, 30 + seed), n, n) for seed in range(30) for n in range(3)]
    _check(make, texts + [prose(50, 250)] * 5)


def test_a_large_group_is_compared_in_small_blocks(make, monkeypatch):
    monkeypatch.setattr(similarity_join, "BLOCK_SETS", 20)
    compare = similarity_join._compare

    def bounded(threshold):
        compare_rows = compare(threshold)

        def checked(rows):
            assert rows.num_rows <= 80, "more than two parts at once"
            return compare_rows(rows)

        return checked

    monkeypatch.setattr(similarity_join, "_compare", bounded)
    _check(make, [_edited(prose(50, 250), n % 14, n) for n in range(200)])


def test_tables_without_links(make):
    _check(make, [prose(i, 50) for i in range(5)])
    _check(make, [None, "", None])
    assert similar_texts(make([])).count() == 0


def test_pairs_at_the_threshold_pass_every_step():
    draw = np.random.default_rng(1)
    equal = (draw.random((100_000, 96)) < 0.8).cumsum(axis=1)
    for compared in range(16, 97, 16):
        assert (equal[:, compared - 1] >= least_matches(compared, 0.8, 1e-7)).all()
    assert least_matches(96, 0.8, 1e-7) > 48  # and pairs half alike do not


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(100)] + [(300, 200), (200, 300), (400, 400), (250, 300)]
    rows = linked_groups(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.id: r.component for r in rows} == {
        **{i: 0 for i in range(101)}, 200: 200, 250: 200, 300: 200, 400: 400}
