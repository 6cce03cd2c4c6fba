"""How filters on a text collection interact: what each drops, in every order.

Words get numbers from one dictionary of the whole collection, and the texts
become a sparse matrix with a row for each text, a column for each word and the
number of occurrences as values. It is kept in shards, each a bounded group of
texts in compressed rows. Its row sums and the number of its values a row say
which texts are short or repeat themselves. With three more conditions each
text has a set of filters that it fails. How many texts there are of each set
says what any order of the filters drops at each step.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custseg.llm.storage import stored
from custseg.llm.words import find_words, slices

#: Texts of a shard of the matrix have about this many bytes; a longer text is a shard of its own.
SHARD_BYTES = 8 << 20
#: Shards that a task holds at a time, whatever the size of the collection.
SHARDS_TOGETHER = 2
#: Shards are written so many at a time, else a task holds all shards of its file. Columns and words don't repeat within a shard.
SHARD_FILES = {
    "parquet.block.row.count.limit": SHARDS_TOGETHER,
    "parquet.enable.dictionary#columns.list.element": "false",
    "parquet.enable.dictionary#words.list.element": "false",
}
#: Groups of words that are numbered each by itself.
WORD_GROUPS = 1 << 12

LEAST_WORDS = 200
LEAST_DISTINCT_PER_CENT = 50
MOST_CAPITALS_PER_CENT = 2
SYMBOLS = r"[#$%&*|]"
#: One letter for each filter: short, repetitive, shouting, symbols, copy.
FILTERS = "ABCDE"


def count_words(docs: DataFrame) -> DataFrame:
    """Shards of docs: document (structs), starts, columns, counts and words.

    docs has text and a struct column document that stays as it is. Text i of a
    shard has the values from starts[i] to starts[i + 1]; columns are places in
    the shard's own list of words. words has that list in one string for each
    group of words, with a space between words.
    """
    kept = docs.schema["document"].dataType

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch["text"], SHARD_BYTES):
                found = find_words(batch["text"][first:last])
                words = found.distinct()
                spelled = words.dictionary.to_pylist()
                groups = np.array([zlib.crc32(word) % WORD_GROUPS for word in spelled], np.int64)
                order = np.argsort(groups, kind="stable")
                bounds = np.searchsorted(groups[order], np.arange(WORD_GROUPS + 1))
                listed = [spelled[k] for k in order]
                joined = [b" ".join(listed[a:b]).decode() for a, b in zip(bounds, bounds[1:])]
                place = np.empty(len(order), np.int64)
                place[order] = np.arange(len(order))
                width = max(len(order), 1)
                owners = np.repeat(np.arange(last - first), np.diff(found.offsets))
                cells, counts = np.unique(owners * width + place[words.indices.to_numpy()], return_counts=True)
                starts = np.searchsorted(cells, np.arange(last - first + 1) * width)
                one = lambda values, kind: pa.array([values], pa.list_(kind))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.ListArray.from_arrays(pa.array([0, last - first], pa.int32()), batch["document"][first:last]),
                        one(starts, pa.int32()),
                        one(cells % width, pa.int32()),
                        one(counts, pa.int32()),
                        one(joined, pa.string()),
                    ],
                    names=["document", "starts", "columns", "counts", "words"],
                )

    layout = f"document array<{kept.simpleString()}>, starts array<int>, columns array<int>, counts array<int>, words array<string>"
    return docs.select("document", "text").mapInArrow(count, layout)


def term_matrix(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The matrix in shards (document, starts, columns, counts) and its dictionary (word, number).

    Each word of a shard is looked up once, however many of its texts have it.
    A null text has an empty row.
    """
    shards = stored(count_words(docs).withColumn("shard", F.monotonically_increasing_id()), "word-counts", SHARD_FILES)
    parts = shards.count() // SHARDS_TOGETHER + 1
    # Numbers are given group by group, so that no task has to know all words. A group's words travel together.
    groups = shards.select("shard", F.posexplode("words").alias("group", "joined")).where("joined <> ''").repartition("group")
    words = groups.select("shard", "group", F.posexplode(F.split("joined", " ")).alias("place", "word"))
    number = F.col("group").cast("long") * (1 << 40) + F.dense_rank().over(Window.partitionBy("group").orderBy("word"))
    numbered = words.withColumn("number", number)
    kept = shards.schema["document"].dataType.simpleString()

    def renumber(shard: pa.Table, found: pa.Table) -> pa.Table:
        numbers = found["number"].to_numpy()
        numbers = numbers[np.lexsort((found["place"].to_numpy(), numbers >> 40))]
        columns = numbers[shard["columns"].combine_chunks().flatten().to_numpy()]
        return shard.select(["document", "starts", "counts"]).add_column(2, "columns", [pa.array([columns], pa.list_(pa.int64()))])

    matrix = (
        shards.drop("words")
        .repartition(parts, "shard")
        .groupBy("shard")
        .cogroup(numbered.select("shard", "place", "number").repartition(parts, "shard").groupBy("shard"))
        .applyInArrow(renumber, f"document {kept}, starts array<int>, columns array<long>, counts array<int>")
    )
    return matrix, numbered.select("word", "number").distinct()


def row_totals(matrix: DataFrame) -> DataFrame:
    """Each text's document struct with n_words (its row sum) and n_distinct (its number of values)."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                shard = batch.slice(i, 1)
                starts = shard["starts"].flatten().to_numpy()
                sums = np.concatenate([[0], np.cumsum(shard["counts"].flatten().to_numpy(), dtype=np.int64)])[starts]
                filled = np.concatenate([[0], np.cumsum(shard["columns"].flatten().is_valid().to_numpy(zero_copy_only=False))])[starts]
                yield pa.RecordBatch.from_arrays([shard["document"].flatten(), pa.array(np.diff(sums)), pa.array(np.diff(filled))], names=["document", "n_words", "n_distinct"])

    kept = matrix.schema["document"].dataType.elementType
    return matrix.mapInArrow(add, f"document {kept.simpleString()}, n_words long, n_distinct long")


def failed_filters(docs: DataFrame) -> DataFrame:
    """doc_id, source and failed (a bit for each of FILTERS, the first the lowest) of every row of docs."""
    text = F.coalesce("text", F.lit(""))
    facts = docs.select(
        F.struct(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col("source").cast("string").alias("source"),
            (100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > MOST_CAPITALS_PER_CENT * F.length(text)).alias("capitals"),
            text.rlike(SYMBOLS).alias("symbols"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
        ).alias("document"),
        "text",
    )
    rows = row_totals(term_matrix(facts)[0]).select("document.*", "n_words", "n_distinct")
    rows = stored(rows, "text-facts")
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("rows")).where("rows > 1").drop("rows")
    conditions = [
        F.col("n_words") < LEAST_WORDS,
        100 * F.col("n_distinct") < LEAST_DISTINCT_PER_CENT * F.col("n_words"),
        F.col("capitals"),
        F.col("symbols"),
        F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False)),
    ]
    failed = sum((condition.cast("int") * (1 << k) for k, condition in enumerate(conditions)), F.lit(0))
    return rows.join(firsts.hint("merge"), "digest", "left").select("doc_id", "source", failed.alias("failed"))


def audit_orders(failures: DataFrame) -> DataFrame:
    """Every part, order of the filters and step with what the step's filter does there.

    failures has part, failed, good and toxic. They are counted first, so that
    the orders are gone through for a few rows a part, whatever their number.
    """
    counted = failures.groupBy("part", "failed").agg(
        F.count("*").alias("texts"), F.sum(F.col("good").cast("long")).alias("good"), F.sum(F.col("toxic").cast("long")).alias("toxic")
    )
    steps = [
        {"filter_order": order, "step": k + 1, "own": 1 << FILTERS.index(letter), "before": sum(1 << FILTERS.index(other) for other in order[:k])}
        for order in map("".join, permutations(FILTERS))
        for k, letter in enumerate(order)
    ]
    listed = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,own:int,before:int>>")
    fails = F.col("failed").bitwiseAND(F.col("own")) != 0
    passed_before = F.col("failed").bitwiseAND(F.col("before")) == 0
    count = lambda condition, column="texts": F.sum(F.when(condition, F.col(column)).otherwise(0)).cast("long")
    # Of all orders, a text is dropped by this filter in those where it stands before the others that the text fails.
    share = F.when(fails, F.col("texts") * F.lit(factorial(len(FILTERS))) / F.bit_count("failed")).otherwise(0).cast("long")
    return (
        counted.select("*", F.inline(listed))
        .groupBy("part", "filter_order", "step")
        .agg(
            count(~fails & passed_before).alias("kept"),
            count(fails & passed_before).alias("removed"),
            count(fails & ~passed_before).alias("redundant"),
            count(F.col("failed") == F.col("own")).alias("unique_fails"),
            count(fails & passed_before, "good").alias("good_lost"),
            count(fails & passed_before, "toxic").alias("toxic_lost"),
            F.sum(share).alias("shapley"),
        )
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The audit of docs (doc_id, text, source), apart for each source.

    labels has doc_id, quality and toxic; documents without a label are neither
    good nor toxic, and one of several labels is enough. A null text is empty
    and a null source the empty string. Rows are counted each by itself; only a
    smaller doc_id makes a text a copy, so of rows with one doc_id none is the
    other's copy, and rows without doc_id neither are copies nor have labels. An
    empty table has no parts. Other columns are not used.
    """
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    marked = failed_filters(docs).join(marks.hint("merge"), "doc_id", "left")
    no = F.lit(False)
    return audit_orders(marked.select(F.coalesce("source", F.lit("")).alias("part"), "failed", F.coalesce("good", no).alias("good"), F.coalesce("toxic", no).alias("toxic")))


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents with their labels."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    return audit_filters(docs, labels)
