"""Stages of the corpus pipeline on small tables; all texts are made up."""

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, drop_near_duplicates, keep_good, keep_known_languages, pack, redact, run
from tests.llm.conftest import prose
from tests.llm.test_classifiers import _spoken


def test_only_learned_languages_stay(spark, make, tmp_path):
    names = {"aa": "aei", "bb": "oué"}
    make([_spoken(i, v) for i in range(40) for v in names.values()],
         [n for _ in range(40) for n in names]).write.parquet(f"{tmp_path}/documents.parquet")
    asked = [_spoken(1000, "aei"), _spoken(1001, "oué"), _spoken(1002, "yäi"),
             "ένα ποτάμι και μια πέτρα", "река и камень у моста", "123", None]
    rows = keep_known_languages(spark, make(asked), str(tmp_path)).collect()
    assert {r.doc_id: r.lang for r in rows} == {0: "aa", 1: "bb"}


def test_bad_and_empty_texts_go(spark, make, tmp_path):
    texts = [prose(i, 60) if i % 3 else prose(i, 60).upper().replace(" ", "!! ") for i in range(300)]
    make(texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet")
    asked = [prose(900, 60), prose(901, 60).upper().replace(" ", "!! "), None, " ", prose(902, 60)]
    assert [r.doc_id for r in keep_good(spark, make(asked), str(tmp_path)).collect()] == [0, 4]


def test_one_of_each_near_duplicate_class_stays(spark, make):
    text = prose(1, 200)
    docs = make([text, text + " end", prose(2, 200), None, prose(3, 200), prose(4, 200)])
    docs = docs.unionByName(docs.where("doc_id = 2"))  # a repeated row
    docs = docs.withColumn("doc_id", F.when(F.col("doc_id") < 4, F.col("doc_id")))
    kept = drop_near_duplicates(spark, docs, "").collect()
    assert sorted(r.text or "" for r in kept) == sorted(["", *[prose(i, 200) for i in (2, 3, 4)],
                                                         next(r.text for r in kept if r.text and text[:50] in r.text)])
    assert len(kept) == 5


def test_redacted_texts_are_counted_anew_and_packed(spark, make):
    docs = make(["mail a@example.com now", None]).withColumn("n_chars", F.lit(1).cast("long"))
    clean = redact(spark, docs, "").orderBy("doc_id").collect()
    assert [(r.text, r.n_chars) for r in clean] == [("mail <EMAIL> now", 16), (None, None)]
    pieces = pack(spark, docs, "").collect()
    assert {r.doc_id for r in pieces} == {0, 1}


def test_all_stages_run_on_odd_tables(spark, odd_dir):
    assert len(STAGES) == 5
    assert run(spark, odd_dir).count() > 0
