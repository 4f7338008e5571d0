"""Render conversations as training text with a loss mask, in Spark expressions.

    <|turn|>user<|text|>Hi<|next|>Are you there?<|end|>
    <|turn|>assistant<|text|>Yes.<|end|>

Turns are sorted, and adjacent turns of one role share a block in which
``<|next|>`` keeps them apart. Strings inside a text that some chat template
would take for control are escaped with one more backslash after their first
character, so a text can't end its own turn and the original can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What follows "<" or "[" (and backslashes) in a control string: our own
#: <|...|>, and the <s>, </s>, [INST], [/INST] of other templates.
CONTROL_REST = r"(?=\||/?s>|/?INST\])"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL_REST, r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL_REST, "$1$2")


def _or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def format_conversations(df: DataFrame, key: str = "conv_id", order: str = "turn",
                         role: str = "role", text: str = "text",
                         trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``key``, ``formatted`` and ``segments``, the same
    text cut into (text, loss) pieces of which only the trained role's own texts
    have ``loss``.

    Turns with the same number (or none, which come first) are ordered by role and
    text, and repeated rows are kept. A null role or text is an empty one. The rows
    of one conversation meet in one task, as its text is one value. Other columns
    are ignored.
    """
    turns = df.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(
        F.col(order).alias("turn"), _or_empty(F.col(role)).alias("role"),
        _or_empty(F.col(text)).alias("text")))).alias("turns"))

    def pieces(turn: Column, i: Column) -> Column:
        opening = F.concat(F.lit("<|turn|>"), escaped(turn["role"]), F.lit("<|text|>"))
        before = F.get(F.col("turns"), i - 1)
        lead = (F.when(i == 0, opening)
                .when(before["role"] == turn["role"], F.lit("<|next|>"))
                .otherwise(F.concat(F.lit("<|end|>\n"), opening)))
        return F.array(
            F.struct(lead.alias("text"), F.lit(False).alias("loss")),
            F.struct(escaped(turn["text"]).alias("text"),
                     (turn["role"] == trained_role).alias("loss")))

    closing = F.array(F.struct(F.lit("<|end|>\n").alias("text"), F.lit(False).alias("loss")))
    segments = turns.select(
        key, F.concat(F.flatten(F.transform("turns", pieces)), closing).alias("segments"))
    return segments.select(key, F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns a formatted text was made of."""
    def block(b: Column) -> Column:
        parts = F.split(F.substr(b, F.lit(len("<|turn|>") + 1)), r"<\|text\|>")
        return F.transform(F.split(parts[1], r"<\|next\|>"), lambda t: F.struct(
            unescaped(parts[0]).alias("role"), unescaped(t).alias("text")))

    blocks = F.split(formatted, r"<\|end\|>\n")
    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), block))


def format_digests(conversations: DataFrame) -> DataFrame:
    """What can be read back from every formatted conversation, as digests:
    conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars."""
    read = format_conversations(conversations).select(
        "conv_id", F.length("formatted").alias("formatted_chars"),
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]),
                                 lambda s: unescaped(s["text"])), "").alias("loss"))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"))
