"""Find and redact personal data, also in forms that no fixed rule describes.

Rules find e-mail addresses, IP addresses, card and phone numbers. These are the
seeds: the two words before each of them are a pattern. Patterns and the identifiers
behind them form a graph in which scores pass back and forth until they settle: a
pattern scores the mean of its identifiers, and an identifier that no rule knows a
little less than the mean of its patterns. So unknown identifiers hardly count against a
pattern, unless they also stand behind patterns that introduce nothing personal. In the
end, trusted patterns mark the identifiers that no rule knows, such as customer numbers
after "account number".

All of it is built from Spark expressions. Values are kept as hashes only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators.graph import join_per_key
from courtline.session import checkpoint_root, scratch_path

#: Kind of what the patterns find, after those of the rules.
LEARNED = "id"
#: The different known identifiers that a pattern needs, and its score, to be trusted.
LEAST_KNOWN, TRUSTED = 5, 0.7
#: What an unknown identifier keeps of its patterns' score: with 0.8, a pattern is trusted
#: from about one known identifier in three.
KEPT = 0.8
#: Rounds in which identifiers pass scores from one pattern to another. What stands
#: behind one pattern only is solved at once, so few are needed.
ROUNDS = 3

_LOCAL = "A-Za-z0-9._%+-"
#: A run of letters, digits and inner separators, a space between digits included, with
#: three digits or more.
_IDENTIFIER = (r"(?<![A-Za-z0-9])(?=(?:(?:[A-Za-z._@:/-]|(?<=[0-9]) (?=[0-9]))*+[0-9]){3})"
               r"[A-Za-z0-9](?:[._@:/-]?+[A-Za-z0-9]|(?<=[0-9]) (?=[0-9]))++")
#: Places are counted in code points (start, end) and in bytes, by which a text is cut fast.
_SPAN = ("struct<kind:string,start:int,end:int,start_byte:int,end_byte:int,value:long,"
         "before:string>")
#: Items in a block of :func:`_running`.
_BLOCK = 64


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), 0)


def _running(items: Column, start: Column, step: Callable[[Column, Column], Column]) -> Column:
    """The state after each item, from ``start`` on, where ``step`` makes the next state.

    A list that grows by one is copied each time, so states are listed in short blocks,
    and only each block's last one is carried on: time grows with the number of items.
    """
    def carried(states: Column, state: Column) -> Column:
        return F.concat(states, F.array(state))

    def listed(blocks: Column) -> Column:
        before = F.slice(F.aggregate(blocks, F.array(start), lambda states, block: carried(
            states, F.aggregate(block, F.element_at(states, -1), step))), F.lit(1), F.size(blocks))
        return F.flatten(F.zip_with(blocks, before, lambda block, state: F.slice(F.aggregate(
            block, F.array(state), lambda states, item: carried(
                states, step(F.element_at(states, -1), item))), 2, _BLOCK)))

    return _let(items, lambda all_: _let(F.transform(
        F.sequence(F.lit(0), F.floor(F.size(all_) / _BLOCK).cast("int")),
        lambda i: F.slice(all_, i * _BLOCK + 1, F.lit(_BLOCK))), listed))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."),
                    lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))


def _is_card(value: Column) -> Column:
    """16 to 19 digits whose weighted sum (every second one doubled, from the
    right) is a multiple of ten."""
    digits = F.reverse(_digits(value))

    def weighted(place: Column) -> Column:
        digit = F.substring(digits, place, 1).cast("int")
        return F.when(place % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0),
                        lambda sum_, place: sum_ + weighted(place))
    return F.length(digits).between(16, 19) & (total % 10 == 0)


def _is_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(8, 15)


#: Kind, pattern, a character that every match has, and what a match must fulfil.
#: Where a match can start inside a run only right behind the match before (\G), the
#: patterns say so, and they never give back what they took: long runs stay cheap.
RULES: list[tuple[str, str, str, Callable[[Column], Column]]] = [
    ("email", rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
     lambda value: F.lit(True)),
    ("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", ".", _is_ip),
    ("card", r"[0-9](?:[ -]?+[0-9])++", "", _is_card),
    ("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", _is_phone),
]


def _spans(text: Column, kind: str, pattern: str,
           valid: Callable[[Column], Column]) -> Column:
    """The valid matches of a pattern in order, with their places."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def part(gap: Column, value: Column) -> Column:
        value = F.coalesce(value, F.lit(""))
        before = F.regexp_extract(F.lower(F.right(gap, F.lit(64))), r"(\S+\s+\S+)\s*$", 1)
        return F.struct(value.alias("value"), before.alias("before"), *[
            size(c).alias(f"{name}_{unit}") for unit, size in (("chars", F.length), ("bytes", F.octet_length))
            for name, c in (("gap", gap), ("value", value))])

    def behind(so_far: Column, part: Column) -> Column:
        return F.struct(*[(so_far[unit] + part[f"gap_{unit}"] + part[f"value_{unit}"]).alias(unit)
                          for unit in ("chars", "bytes")])

    def span(part: Column, end: Column) -> Column:
        return F.when((part["value"] != "") & valid(part["value"]), F.struct(
            F.lit(kind).alias("kind"), (end["chars"] - part["value_chars"]).alias("start"),
            end["chars"].alias("end"), (end["bytes"] - part["value_bytes"]).alias("start_byte"),
            end["bytes"].alias("end_byte"), F.xxhash64(part["value"]).alias("value"),
            part["before"].alias("before")))

    start = F.struct(F.lit(0).alias("chars"), F.lit(0).alias("bytes"))
    return _let(F.zip_with(F.split(text, pattern), matches, part), lambda parts: F.array_compact(
        F.zip_with(parts, _running(parts, start, behind), span)))


def _when_present(text: Column, sign: str, spans: Column) -> Column:
    present = text.rlike("[0-9]") if not sign else F.contains(text, F.lit(sign))
    return F.when(present, spans).otherwise(F.array().cast(f"array<{_SPAN}>"))


def find_by_rules(text: Column) -> Column:
    """Spans of all rules, by kind in their order, then by start."""
    return F.concat(*[_when_present(text, sign, _spans(text, kind, pattern, valid))
                      for kind, pattern, sign, valid in RULES])


def _without_overlaps(others: Column, ruled: Column) -> Column:
    """Those of ``others`` that share no place with any of ``ruled``, in one pass forth
    and one back over all of them in order."""
    def marked(spans: Column, rule: bool) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), F.lit(rule).alias("rule"), s.alias("span")))

    def apart(spans: Column) -> Column:
        last_end = _running(spans, F.lit(0), lambda end, s: F.when(
            s["rule"], F.greatest(end, s["end"])).otherwise(end))
        next_start = F.reverse(_running(F.reverse(spans), F.lit(2 ** 31 - 1), lambda start, s: F.when(
            s["rule"], s["start"]).otherwise(start)))
        free = F.zip_with(last_end, next_start, lambda end, start: F.struct(
            end.alias("from"), start.alias("to")))
        return F.array_compact(F.zip_with(spans, free, lambda s, gap: F.when(
            ~s["rule"] & (s["start"] >= gap["from"]) & (s["end"] <= gap["to"]), s["span"])))

    both = F.array_sort(F.concat(marked(others, False), marked(ruled, True)))
    return F.when((F.size(others) == 0) | (F.size(ruled) == 0), others).otherwise(_let(both, apart))


def trusted_patterns(seen: DataFrame) -> DataFrame:
    """The patterns (before) that are trusted in the end, from the distinct (before,
    value, known) of all identifiers. No known identifiers give no patterns."""
    checkpoint_root(seen.sparkSession)
    seen = seen.groupBy("before", "value").agg(F.max("known").alias("known")).checkpoint()
    # an identifier that a rule knows anywhere is known behind every pattern
    values = seen.groupBy("value").agg(F.max("known").alias("known"), F.count(F.lit(1)).alias("n"))
    links = join_per_key(seen.drop("known"), values, "value", "n", seen.count()).checkpoint()
    unknown = ~F.col("known")
    sizes = links.groupBy("before").agg(
        F.count_if("known").alias("sure"), F.count(F.lit(1)).alias("all"),
        F.count_if(unknown & (F.col("n") == 1)).alias("alone")).checkpoint()

    def scored(passed: Column) -> Column:
        # an identifier of this pattern alone scores KEPT times what the pattern does
        return (F.col("sure") + passed) / (F.col("all") - KEPT * F.col("alone"))

    patterns = sizes.withColumn("score", scored(F.lit(0.0)))
    shared = links.where(unknown & (F.col("n") > 1)).select("before", "value")
    for _ in range(ROUNDS):
        means = shared.join(patterns.select("before", "score"), "before").groupBy("value").agg(
            (KEPT * F.avg("score")).alias("score"))
        passed = shared.join(means, "value").groupBy("before").agg(F.sum("score").alias("passed"))
        patterns = sizes.join(passed, "before", "left").withColumn(
            "score", scored(F.coalesce("passed", F.lit(0.0)))).drop("passed").checkpoint()
    return patterns.where((F.col("sure") >= LEAST_KNOWN) & (F.col("score") >= TRUSTED)).select("before")


def find_personal_data(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, text_hash, spans) of every row of ``df``, where spans is an array of
    (kind, start, end, start_byte, end_byte), in code points and in bytes of UTF-8, the
    ends exclusive: those of the rules first, by kind and start, then those of learned
    patterns, which overlap none of them.

    A null or empty text has no spans. Repeated rows and keys each give a row.
    Other columns are ignored.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "personal-data")
    content = F.coalesce(F.col(text), F.lit(""))
    ruled = df.select(F.col(key).alias("key"), content.alias("text")).select(
        F.monotonically_increasing_id().alias("row"), "key", F.xxhash64("text").alias("text_hash"),
        find_by_rules(F.col("text")).alias("ruled"),
        _when_present(F.col("text"), "", _spans(F.col("text"), LEARNED, _IDENTIFIER,
                                                lambda v: F.length(v) >= 6)).alias("others"))
    ruled.withColumn("others", _without_overlaps(F.col("others"), F.col("ruled"))).write.parquet(path)
    rows = spark.read.schema(ruled.schema).parquet(path)

    seen = (rows.select(F.explode(F.concat("ruled", "others")).alias("span"))
            .where(F.col("span.before") != "")
            .select("span.before", "span.value", (F.col("span.kind") != LEARNED).alias("known"))
            .distinct())
    places = ["kind", "start", "end", "start_byte", "end_byte"]
    learned = (rows.select("row", F.explode("others").alias("span"))
               .withColumn("before", F.col("span.before"))
               .join(trusted_patterns(seen), "before", "left_semi")
               .groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
                   *[f"span.{c}" for c in places]))).alias("learned")))
    plain = F.transform("ruled", lambda s: F.struct(*[s[c].alias(c) for c in places]))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,start_byte:int,end_byte:int>>")
    return rows.join(learned, "row", "left").select(
        F.col("key").alias(key), "text_hash",
        F.concat(plain, F.coalesce("learned", none)).alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span, or run of overlapping spans, replaced by the kind of
    the first one (of those the longest) in capitals and angle brackets."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start_byte"].alias("start"), (-s["end_byte"]).alias("minus_end"), s["kind"].alias("kind"))))

    def cut(content: Column, start: Column, end: Column) -> Column:
        return F.substring(content, start + 1, end - start).cast("string")

    def replaced(content: Column, spans: Column) -> Column:
        def joined(ends: Column) -> Column:
            # the place up to which the text is done before each span, and after the last
            done = F.concat(F.array(F.lit(0)), ends)
            parts = F.zip_with(spans, F.slice(done, F.lit(1), F.size(spans)), lambda s, at: F.when(
                s["start"] >= at, F.concat(cut(content, at, s["start"]), F.lit("<"), F.upper(s["kind"]),
                                           F.lit(">"))).otherwise(""))
            return F.concat(F.array_join(parts, ""), cut(
                content, F.element_at(done, -1), F.octet_length(content)))

        return _let(_running(spans, F.lit(0), lambda end, s: F.greatest(end, -s["minus_end"])), joined)

    return _let(text.cast("binary"), lambda content: _let(ordered, lambda spans: replaced(content, spans)))


def redact_personal_data(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` with all personal data in ``text`` replaced by its kind; rows, other
    columns and texts without any stay as they are."""
    found = (find_personal_data(df, key, text).where(F.size("spans") > 0)
             .select(F.struct(F.col(key).alias("key"), F.col("text_hash").alias("hash")).alias("same"),
                     "spans").dropDuplicates(["same"]))
    # the row is kept in one column, so that no other name can clash
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"),
                     F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("hash")).alias("same"))
    changed = F.when(F.col("spans").isNull(), F.col("row")[text]).otherwise(
        redacted(F.col("row")[text], F.col("spans")))
    return rows.join(found, rows["same"].eqNullSafe(found["same"]), "left").select(*[
        changed.alias(c) if c == text else F.col("row")[c].alias(c) for c in df.columns])


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data of every document: doc_id, the number of each rule's matches
    (n_email, n_ip, n_card, n_phone), a digest of their places (base_sha256) and all
    places as kind:start:end (spans)."""
    found = find_personal_data(spark.read.parquet(f"{base_dir}/documents.parquet"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind, *_ in RULES],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != LEARNED)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))
