"""Turn dialogues into training examples, one from each speaker's point of view.

For every speaker of a dialogue the whole dialogue is rendered with that speaker
as the assistant and all others as users with their names. The spans of the
assistant's own words are what a model is to learn from that rendering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
#: Instructions are shown in every rendering and have no point of view of their own.
INSTRUCTING = "system"
#: Dialogues with more turns are rendered in parts of this many.
PART_TURNS = 512


def _views_in_parts(clean: DataFrame, part_turns: int) -> DataFrame:
    """dialogue, part, turns and speaker for every part and speaker of long dialogues.

    No task takes a whole dialogue: turns are numbered by their order stretch by
    stretch of turn numbers, and the sizes of those before say where one starts.
    """
    unique = clean.distinct()
    without_number = F.lit(-(1 << 60)) - F.pmod(F.xxhash64("speaker", "text"), F.lit(1024))
    placed = unique.withColumn("stretch", F.coalesce(F.floor(F.col("turn") / part_turns), without_number))
    earlier = Window.partitionBy("dialogue").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("dialogue", "stretch").count().select("dialogue", "stretch", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("dialogue", "stretch").orderBy("turn", "speaker", "text"))
    ordered = placed.join(starts, ["dialogue", "stretch"]).withColumn("place", F.col("before") + within - 1)
    listed = F.array_sort(F.collect_list(F.struct("place", "speaker", "text")))
    parts = ordered.groupBy("dialogue", F.floor(F.col("place") / part_turns).alias("part")).agg(
        F.transform(listed, lambda turn: F.struct(turn["speaker"].alias("speaker"), turn["text"].alias("text"))).alias("turns")
    )
    opening_rules = F.filter("turns", lambda turn: turn["speaker"] == INSTRUCTING).alias("instructions")
    shown = F.when(F.col("part") == 0, F.col("turns")).otherwise(F.concat("instructions", "turns"))
    parts = parts.join(parts.where("part = 0").select("dialogue", opening_rules), "dialogue")
    speakers = clean.where(F.col("speaker") != INSTRUCTING).select("dialogue", "speaker").distinct()
    return parts.select("dialogue", "part", shown.alias("turns")).join(speakers, "dialogue")


def rotate_speakers(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """conv_id, part, speaker, text and learned for each speaker of each dialogue.

    turns has conv_id, turn, role (who speaks) and text. learned lists the
    start and end, counted in characters of text, of the speaker's own words.
    Turns are put in order of turn, then role and text; those without a number
    come first. Repeated rows count once, a null text is empty, and a null role
    is an unnamed user without a point of view. Marks of turns within a text or
    a name are broken up by a space. Turns without conv_id form one dialogue.
    Other columns are not used.

    A dialogue of more than part_turns turns is rendered in parts of so many.
    Every speaker gets a rendering of every part, and the instructions among
    the first part's turns open the later parts as well.
    """
    plain = lambda column: F.regexp_replace(column, r"<\|(im_start|im_end)\|>", "<| $1|>")
    clean = turns.select(F.struct("conv_id").alias("dialogue"), "turn", F.col("role").alias("speaker"), plain(F.coalesce("text", F.lit(""))).alias("text"))
    # Most dialogues fit in one part. Their texts are shuffled once, those of the others several times.
    long = turns.groupBy(F.struct("conv_id").alias("dialogue")).count().where(F.col("count") > part_turns).select("dialogue")
    whole = clean.join(long, "dialogue", "left_anti").groupBy("dialogue").agg(F.array_sort(F.collect_set(F.struct("turn", "speaker", "text"))).alias("turns"))
    speakers = F.array_distinct(F.filter(F.transform("turns", lambda turn: turn["speaker"]), lambda speaker: speaker != INSTRUCTING))
    said = F.transform("turns", lambda turn: F.struct(turn["speaker"].alias("speaker"), turn["text"].alias("text")))
    views = whole.select("dialogue", F.lit(0).cast("long").alias("part"), said.alias("turns"), F.explode(speakers).alias("speaker"))
    views = views.unionByName(_views_in_parts(clean.join(long, "dialogue", "left_semi"), part_turns))

    def opening(turn: Column) -> Column:
        name = F.regexp_replace(plain(turn["speaker"]), r"\s+", " ")
        other = F.concat(F.lit("user"), F.coalesce(F.concat(F.lit(" name="), name), F.lit("")))
        role = F.when(turn["speaker"] == F.col("speaker"), "assistant").when(turn["speaker"] == INSTRUCTING, INSTRUCTING).otherwise(other)
        return F.concat(F.lit(TURN_START), role, F.lit("\n"))

    rendered = F.transform(
        "turns",
        lambda turn: F.struct(
            opening(turn).alias("opening"),
            turn["text"].alias("words"),
            F.coalesce(turn["speaker"] == F.col("speaker"), F.lit(False)).alias("own"),
        ),
    )
    closing = f"{TURN_END}\n"
    nothing = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add_turn(state: Column, turn: Column) -> Column:
        start = state["end"] + F.length(turn["opening"])
        end = start + F.length(turn["words"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        spans = F.when(turn["own"], F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct((end + len(closing)).alias("end"), spans.alias("spans"))

    return views.withColumn("rendered", rendered).select(
        "dialogue.conv_id",
        "part",
        "speaker",
        F.array_join(F.transform("rendered", lambda turn: F.concat(turn["opening"], turn["words"], F.lit(closing))), "").alias("text"),
        F.aggregate("rendered", nothing, add_turn, lambda state: state["spans"]).alias("learned"),
    )


def dialogue_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations, rendered from the point of view of each of their speakers."""
    return rotate_speakers(spark.read.parquet(f"{data_dir}/conversations.parquet"))
