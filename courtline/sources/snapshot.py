"""The report app's snapshot: ``games.csv`` and ``plays_with_predictions.csv``.

Export writes both files with a header, quoting fields that hold commas,
quotes or line breaks, NULL as an empty field and an empty string as ``""``. Import reads every field as
text and converts it with ``try_cast``, so a bad date or number becomes NULL
instead of failing the read. Whole numbers also parse when written as
``98.0``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators.games import GAME_COLUMNS
from courtline.functions.clock import decimal_text
from courtline.functions.formats import month_label

PLAY_FILE_COLUMNS = ["game_id", "sequence_number", "period", "clock_display",
                     "seconds_remaining", "home_score", "away_score", "score_margin",
                     "home_win_probability", "play_type_text", "text"]
INTEGER_COLUMNS = ["sequence_number", "period", "seconds_remaining", "home_score",
                   "away_score", "score_margin"]

#: Header line, RFC-4180 quoting, whitespace kept as written. NULL is an empty
#: field; an empty string is written quoted (``""``) so the two stay apart.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "",
               "multiLine": "true", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}
#: Reading: only an unquoted empty field is NULL (the marker below never
#: matches a field), so a quoted ``""`` reads back as an empty string.
READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000null\u0000", "emptyValue": ""}


def snapshot_plays(log: DataFrame) -> DataFrame:
    """The plays file's rows from a play log of all games."""
    return log.select(*PLAY_FILE_COLUMNS)


def write_snapshot(games: DataFrame, plays_rows: DataFrame, out_dir: str) -> None:
    """Write ``games.csv`` and ``plays_with_predictions.csv`` folders under ``out_dir``.

    Each is a folder of part files written in parallel; a reader takes the
    folder as one file.
    """
    games.select(*GAME_COLUMNS).write.mode("overwrite").options(
        **CSV_OPTIONS, quoteAll="false").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX") \
        .csv(f"{out_dir}/games.csv")
    plays_rows.write.mode("overwrite").options(**CSV_OPTIONS).csv(f"{out_dir}/plays_with_predictions.csv")


def _whole_number(text):
    """A field holding a whole number ('98' or '98.0'), else NULL."""
    number = decimal_text(text)
    return F.when(number == F.floor(number), number).try_cast("int")


def read_snapshot_plays(spark: SparkSession, path: str) -> DataFrame:
    raw = spark.read.options(**READ_OPTIONS).schema(
        ", ".join(f"{c} string" for c in PLAY_FILE_COLUMNS)).csv(path)
    typed = {c: _whole_number(F.col(c)) for c in INTEGER_COLUMNS}
    typed["home_win_probability"] = decimal_text(F.col("home_win_probability"))
    return raw.withColumns(typed).select(*PLAY_FILE_COLUMNS)


def read_snapshot_games(spark: SparkSession, path: str, tz: str = "UTC") -> DataFrame:
    """Typed games with ``game_day`` and ``month`` as the report filters use them."""
    raw = spark.read.options(**READ_OPTIONS).schema(
        ", ".join(f"{c} string" for c in GAME_COLUMNS)).csv(path)
    games = raw.withColumn("game_date", F.col("game_date").try_cast("timestamp"))
    local = F.from_utc_timestamp(F.col("game_date"), tz)
    return games.withColumns({"game_day": F.to_date(local), "month": month_label(local)})
