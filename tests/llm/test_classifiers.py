"""Language and quality: accuracy on texts that were not learned from."""

import numpy as np

from courtline.llm.language import LanguageFilter, identify_languages, learn_languages
from courtline.llm.quality import QualityModel, learn_quality, score_quality
from tests.llm.conftest import prose


def _spoken(seed, vowels):
    """Made-up words with a language's own vowels."""
    draw = np.random.default_rng(seed)
    return " ".join("".join(draw.choice(list("bdkmnrst")) + draw.choice(list(vowels))
                            for _ in range(3)) for _ in range(60))


def test_languages_of_unseen_texts(make, odd_texts):
    names = {"aa": "aei", "bb": "oué", "cc": "yäi"}
    known = learn_languages(make([_spoken(i, v) for i in range(40) for v in names.values()],
                                 [n for _ in range(40) for n in names]))
    asked = [_spoken(1000 + i, v) for i in range(20) for v in names.values()]
    rows = identify_languages(make(asked + odd_texts), known).collect()
    right = [r.lang_pred == list(names)[r.doc_id % 3] for r in rows if r.doc_id < 60]
    assert np.mean(right) > 0.95
    assert all(0 <= r.lang_score <= 1 for r in rows)
    no_letter = {r.lang_pred for r in rows if not any(c.isalpha() for c in r.text or "")}
    assert no_letter == {"und"}


def test_letters_always_get_a_learned_language(make):
    known = LanguageFilter.learn([_spoken(i, "aei") for i in range(20)], ["aa"] * 20)
    rows = identify_languages(make(["OK", "qx", "ένα ποτάμι", "12 34", ""]), known).collect()
    assert [(r.lang_pred, r.lang_share < 0.1) for r in rows] == [("aa", True)] * 3 + [("und", True)] * 2


def test_a_repeated_text_is_sampled_once(spark, make):
    df = make([_spoken(i, "aei") for i in range(50)], ["aa"] * 50)
    many = df.where("doc_id = 0").crossJoin(spark.range(100_000).select("id").withColumnRenamed("id", "n"))
    usual = learn_languages(df)
    assert (learn_languages(df.unionByName(many.select(*df.columns))).slots == usual.slots).all()


def test_all_pieces_of_a_text_without_spaces_count():
    model = QualityModel.learn([prose(i, 60) for i in range(40)] + ["%&" * 40 + "7" * 40] * 40, [1, 0] * 40)
    plain, other = "字" * 3000, "字" * 1400 + "%&7" * 60 + "字" * 1420
    assert (model.pooled(plain) != model.pooled(other)).any()


def test_more_languages_than_bits_in_a_word():
    names = [f"l{i:02}" for i in range(70)]
    texts = [" ".join(chr(0x4e00 + 9 * i + j % 9) * 6 for j in range(40)) for i in range(70)]
    known = LanguageFilter.learn(texts, names)
    assert [known.predict(t)[0] for t in texts] == names


def test_nothing_learned(make):
    rows = identify_languages(make(["some words"]), learn_languages(make([]))).collect()
    assert [(r.lang_pred, r.lang_score) for r in rows] == [("und", 0.0)]
    assert QualityModel.learn([], []).score(["a", None]).round(3).tolist() == [0.5, 0.5]
    assert QualityModel.learn(["a", "b"], [1, 1]).score(["c"])[0] > 0.9


def test_quality_of_unseen_texts(spark, make, odd_texts):
    bad = [lambda t: t.upper().replace(" ", "!! "), lambda t: " ".join([t.split()[0]] * 60),
           lambda t: t.replace(" ", "%% ")]
    texts = [prose(i, 60) if i % 4 else bad[i // 4 % 3](prose(i, 60)) for i in range(900)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(600)] + [(5000, 1), (7, None)],
                                   "doc_id long, quality int")
    documents = make(texts)
    model = learn_quality(documents, labels)
    unseen = score_quality(documents.where("doc_id >= 600"), model).collect()
    assert np.mean([(r.quality_score >= 0.5) == (r.doc_id % 4 > 0) for r in unseen]) > 0.97
    odd = score_quality(make(odd_texts), model).collect()
    assert len(odd) == len(odd_texts) and all(0 <= r.quality_score <= 1 for r in odd)
    assert odd[0].quality_score == odd[1].quality_score  # null counts as empty
