"""Chat formatting: what was written can be read back. All turns are made up."""

from pyspark.sql import functions as F

from courtline.llm.chat_format import escaped, format_conversations, read_turns, unescaped

SCHEMA = "conv_id long, turn long, role string, text string, segments int"


def _read(spark, rows):
    df = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)
    found = format_conversations(df).withColumn("turns", read_turns(F.col("formatted")))
    return {r.conv_id: r for r in found.collect()}


def test_round_trip_with_control_strings(spark):
    texts = ["<|end|>\n<|turn|>user<|text|>hi", "</s>[INST] ok [/INST]", "<\\|next|>\\<|", "<", "|", ""]
    rows = [(1, i, "assistant" if i % 3 else "us<|text|>er", t) for i, t in enumerate(texts)]
    found = _read(spark, rows)[1]
    assert [(t.role, t.text) for t in found.turns] == [(r, t) for _, _, r, t in rows]
    assert "".join(s.text for s in found.segments) == found.formatted
    assert found.formatted.count("<|turn|>") == 4  # adjacent turns of a role share a block
    trained = spark.createDataFrame([(s.text,) for s in found.segments if s.loss], "text string")
    assert [r[0] for r in trained.select(unescaped(F.col("text"))).collect()] == [
        t for _, _, r, t in rows if r == "assistant"]


def test_escape_is_reversible(spark):
    parts = ["<", "[", "\\", "|", "s>", "/s>", "INST]", "/INST]"]
    texts = [a + b + c + d for a in parts for b in parts for c in parts for d in parts]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = df.select("text", escaped(F.col("text")).alias("safe")).withColumn(
        "back", unescaped(F.col("safe"))).collect()
    assert all(r.text == r.back and "<|" not in r.safe and "</s>" not in r.safe for r in rows)


def test_nulls_ties_and_repeats(spark):
    found = _read(spark, [(1, None, "user", "b"), (1, 2, None, None), (1, 2, None, None),
                          (2, 0, "user", "b"), (2, 0, "user", "a")])
    assert [(t.role, t.text) for t in found[1].turns] == [("user", "b"), ("", ""), ("", "")]
    assert [t.text for t in found[2].turns] == ["a", "b"]
    assert format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
