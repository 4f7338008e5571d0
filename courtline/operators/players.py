"""Player figures read from the texts of plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.clock import integer_text

MADE, MISSED, ASSISTED = " makes ", " misses ", " assists)"


def player_box_scores(plays: DataFrame) -> DataFrame:
    """Points, made shots (free throws included) and assists of each player in each game.

    A made shot reads ``<scorer> makes ... (<helper> assists)``; the part in brackets may
    be missing. A name is what the text says without outer spaces; plays without a
    team make a team of their own, and points that are no whole number count as 0.
    """
    text = F.col("text")
    scorer = F.trim(F.substring_index(text, MADE, 1))
    helper = F.when(text.endswith(ASSISTED) & text.contains("("), F.trim(F.substring_index(
        F.expr(f"left(text, length(text) - {len(ASSISTED)})"), "(", -1)))
    value = F.coalesce(integer_text(F.get_json_object("raw_json", "$.scoreValue")), F.lit(0))

    def part(player, points, made_shots, assists):
        return F.struct(player.alias("player"), points.cast("long").alias("points"),
                        F.lit(made_shots).alias("made_shots"), F.lit(assists).alias("assists"))

    parts = F.array(part(scorer, value, 1, 0), part(helper, F.lit(0), 0, 1))
    return (plays.where(text.contains(MADE)).select("game_id", "team_id", F.inline(parts))
            .where(F.col("player") != "").groupBy("game_id", "team_id", "player")
            .agg(*[F.sum(c).alias(c) for c in ("points", "made_shots", "assists")]))


def shooting_trends(plays: DataFrame) -> DataFrame:
    """Shots of each player by season and kind (``free throw``, ``two``, ``three``), with
    the share made and that of the latest earlier season with such shots.

    ``plays`` needs a ``season``. A shot reads ``<player> makes ...`` or ``<player>
    misses ...``; the first of the two words counts. Plays without a player are left out.
    """
    text, made_at, missed_at = F.col("text"), F.locate(MADE, "text"), F.locate(MISSED, "text")
    made = (made_at > 0) & ((missed_at == 0) | (made_at < missed_at))
    word = F.when(made, F.lit(MADE)).otherwise(F.lit(MISSED))
    at = F.when(made, made_at).otherwise(missed_at)
    rest = text.substr(at + F.length(word), F.length(text))
    kind = (F.when(rest.contains("free throw"), "free throw")
            .when(rest.contains("three point"), "three").otherwise("two"))
    shots = plays.where(text.contains(MADE) | text.contains(MISSED)).select(
        F.trim(text.substr(F.lit(1), at - 1)).alias("player"), "season", kind.alias("shot_kind"),
        made.alias("_made"))
    shares = shots.where(F.col("player") != "").groupBy("player", "season", "shot_kind").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if("_made").alias("made")).withColumn(
        "made_share", F.col("made") / F.col("attempts"))
    seasons = Window.partitionBy("player", "shot_kind").orderBy("season")
    return shares.withColumn("previous_share", F.lag("made_share").over(seasons))
