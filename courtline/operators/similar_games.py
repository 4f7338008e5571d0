"""Games that unfolded alike: the nearest courses of the score margin.

The distance of two games is never less than the difference of their summed margins. So
games are put in order of that sum and cut into blocks of equal size. The nearest games in
a game's own block say how far it has to look, and it is compared with no other block
than those within that reach. The result is exact, and no task holds more than two blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.operators.common import play_order, with_position
from courtline.operators.ranking import pinned

#: Minutes of a game without overtime, and its seconds.
MINUTES, SECONDS = 48, 2880
#: Games in a block.
BLOCK_GAMES = 1024
_FOUND = "game_id string, similar_game_id string, apart long"


def game_courses(eligible: DataFrame) -> DataFrame:
    """(game_id, course) of every game with a play in period 4: the score margin after
    each of its 48 minutes, that is at the latest play until then (0 before the first)."""
    minute = F.greatest(F.ceil((SECONDS - F.col("seconds_remaining")) / 60), F.lit(1))
    lasts = (eligible.where(F.col("period").between(1, 4))
             .groupBy("game_id", minute.cast("int").alias("minute")).agg(
                 F.max(F.struct(play_order().alias("at"), "score_margin")).alias("last"),
                 F.max(F.col("period") == 4).alias("late")))
    games = lasts.groupBy("game_id").agg(
        F.collect_list(F.when(F.col("minute") <= MINUTES, F.struct("minute", "last"))).alias("lasts"),
        F.max("late").alias("late")).where("late")

    def margin_after(minute: Column) -> Column:
        until = F.filter("lasts", lambda x: x["minute"] <= minute)
        return F.coalesce(F.array_max(F.transform(until, lambda x: x["last"]))["score_margin"], F.lit(0))

    return games.select("game_id", F.transform(F.sequence(F.lit(1), F.lit(MINUTES)), margin_after)
                        .cast("array<long>").alias("course"))


def _courses(games: pa.Table) -> np.ndarray:
    return games["course"].combine_chunks().flatten().to_numpy().reshape(-1, MINUTES)


def _nearest(games: pa.Table, others: pa.Table, count: int) -> pa.Table:
    """The ``count`` nearest ``others`` of each of ``games``; ties go to the smaller id."""
    others = others.sort_by("game_id")
    ids, other_ids = (np.array(t["game_id"].to_pylist(), object) for t in (games, others))
    courses, other_courses = _courses(games), _courses(others)
    rows, found, apart = [], [], []
    for start in range(0, len(ids), 128):
        part = courses[start:start + 128]
        total = np.zeros((len(part), len(other_ids)), np.int64)
        for m in range(MINUTES):
            total += np.abs(part[:, m, None] - other_courses[None, :, m])
        nearest = np.argsort(total, axis=1, kind="stable")[:, :count + 1]
        for i, near in enumerate(nearest):
            near = near[other_ids[near] != ids[start + i]][:count]
            rows += [ids[start + i]] * len(near)
            found += other_ids[near].tolist()
            apart += total[i, near].tolist()
    return pa.table({"game_id": pa.array(rows, pa.string()), "similar_game_id": pa.array(found, pa.string()),
                     "apart": pa.array(apart, pa.int64())})


def similar_games(eligible: DataFrame, count: int = 5, block_games: int = BLOCK_GAMES) -> DataFrame:
    """The ``count`` games (or all, if fewer) whose course is nearest to each game's, with
    the mean difference of their margins; equal distances go by id."""
    total = F.aggregate("course", F.lit(0).cast("long"), lambda a, b: a + b)
    placed = with_position(game_courses(eligible).withColumn("total", total), [F.col("total"), F.col("game_id")])
    games = pinned(placed.select("game_id", "course", "total",
                                 F.floor((F.col("position") - 1) / block_games).alias("block")))
    own = pinned(games.groupBy("block").applyInArrow(lambda block: _nearest(block, block, count), _FOUND))

    # a game that has found too few so far has to look everywhere
    reach = own.groupBy("game_id").agg(F.count(F.lit(1)).alias("_n"), F.max("apart").alias("_apart")).select(
        "game_id", F.when(F.col("_n") == count, F.col("_apart")).alias("reach"))
    seeking = games.join(reach, "game_id", "left").select(
        "*", (F.col("total") - F.col("reach")).alias("least"), (F.col("total") + F.col("reach")).alias("most"))
    blocks = seeking.groupBy("block").agg(
        F.min("total").alias("from"), F.max("total").alias("to"), F.min("least").alias("least"),
        F.max("most").alias("most"), F.max(F.col("reach").isNull()).alias("all"))
    near = (F.col("to") >= F.col("least")) & (F.col("from") <= F.col("most"))
    # one row for each block, so this join is small
    pairs = pinned(blocks.select(F.col("block").alias("one"), "least", "most", "all").join(
        blocks.select(F.col("block").alias("two"), "from", "to"),
        (F.col("one") != F.col("two")) & (near | F.col("all"))).select("one", "two", "from", "to"))
    asking = (seeking.join(pairs, F.col("block") == F.col("one")).where(near | F.col("reach").isNull())
              .select("one", "two", "game_id", "course", F.lit(True).alias("asks")))
    asked = (games.join(pairs, F.col("block") == F.col("two"))
             .select("one", "two", "game_id", "course", F.lit(False).alias("asks")))

    def compared(rows: pa.Table) -> pa.Table:
        return _nearest(rows.filter(pc.field("asks")), rows.filter(~pc.field("asks")), count)

    further = asking.unionByName(asked).groupBy("one", "two").applyInArrow(compared, _FOUND)

    order = Window.partitionBy("game_id").orderBy("apart", "similar_game_id")
    return (own.unionByName(further).withColumn("position", F.row_number().over(order))
            .where(F.col("position") <= count)
            .select("game_id", "position", "similar_game_id", (F.col("apart") / MINUTES).alias("distance")))
