"""Mix sources to target weights by repeating or thinning their documents.

Each source gets a number of words to reach. A document of a source that has
to reach r times its words is emitted floor(r) times, and once more with
probability r - floor(r), decided by a hash of the document, so that every
run takes the same documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Weights dealt to the sources in the order of their names, again and again.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
#: Words of the mix, as a share of the words there are.
MIX_SHARE = 1.5
#: No source is repeated more often than this.
MOST_REPEATS = 2.0


def source_targets(
    sizes: DataFrame,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    share: float = MIX_SHARE,
    most_repeats: float = MOST_REPEATS,
) -> DataFrame:
    """Words that each source is to give: columns source, source_size, target.

    sizes has a row for each document with its source and size. The mix holds
    share times all words, dealt out by weight; a source stops at most_repeats
    times its own words and the others share what it leaves. Sources are taken
    in code point order, a null source last. Works on one row per source.

    When the sources that reach their limit first are taken out one by one,
    the words left per unit of weight rise as long as a source is taken out
    rightly and fall afterwards; so the level that all the others get is the
    highest of these figures.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    place = F.row_number().over(by_name) - 1
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.get(F.array(*map(F.lit, weights)), place % len(weights)))
        .withColumn("limit", F.col("source_size") * F.lit(float(most_repeats)))
        .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("left", F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("level", F.max(F.col("left") / F.sum("weight").over(onwards)).over(everything))
        .select("source", "source_size", F.least("limit", F.col("weight") * F.col("level")).alias("target"))
    )


def copies_to_take(rate: Column, key: Column, seed: int) -> Column:
    """floor(rate), and one more with the probability of the fraction."""
    draw = F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) / F.lit(float(1 << 53))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    share: float = MIX_SHARE,
    most_repeats: float = MOST_REPEATS,
    seed: int = 7,
) -> DataFrame:
    """Every document with size, source_size, target and copies.

    docs has doc_id, text and source. A null text has size 0. Rows with the
    same doc_id are each taken the same number of times, as are rows without
    one that have the same text. Other columns stay,
    but for those named like the new ones, which are replaced. An empty table
    gives an empty result.
    """
    new = ("size", "source_size", "target", "copies")
    sized = docs.drop(*new).withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
    targets = source_targets(sized.select("source", "size"), weights, share, most_repeats)
    # A name that no column of docs has.
    mixed = "_".join(["mixed", *docs.columns])
    targets = targets.withColumnRenamed("source", mixed)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    return (
        sized.join(targets, F.col("source").eqNullSafe(F.col(mixed)))
        .drop(mixed)
        .withColumn("copies", copies_to_take(rate, F.coalesce("doc_id", F.xxhash64("text")), seed))
    )


def mix_sources(docs: DataFrame, **settings: object) -> DataFrame:
    """The mixed corpus: each document as often as plan_mix says, with the columns of docs unchanged."""
    rows = docs.select("doc_id", "text", "source", F.struct("*").alias("document"))
    planned = plan_mix(rows, **settings).where("copies > 0")
    return planned.select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("document.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix of all documents takes from each of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    return plan_mix(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )
