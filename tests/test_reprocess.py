"""Stored plays brought in line with the feed JSON kept beside them."""

import datetime as dt
import json

from courtline.operators.reprocess import changed_plays
from courtline.schemas import PLAYS
from courtline.session import scratch_path

LONG_AGO = dt.datetime(2020, 1, 1)


def _play(play_id, raw, **stored):
    row = dict.fromkeys(PLAYS.fieldNames()) | {"game_id": "g", "play_id": play_id, "sequence_number": 7,
                                               "raw_json": raw, "updated_at": LONG_AGO} | stored
    return tuple(row[c] for c in PLAYS.fieldNames())


def test_json_is_parsed_once_however_many_values_are_compared(spark):
    path = scratch_path(spark, "plays")
    spark.createDataFrame([], PLAYS).write.parquet(path)
    plan = changed_plays(spark.read.schema(PLAYS).parquet(path))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1
