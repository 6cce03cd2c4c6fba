"""Prepare a training corpus: from raw documents to packed token sequences.

Each stage takes all documents that the one before left and returns a table
that is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custseg.llm.mixing import mix_sources
from custseg.llm.near_duplicates import near_duplicates
from custseg.llm.packing import cut_documents, pack_pieces, tokenizer_file
from custseg.llm.quality_model import score_quality
from custseg.llm.repeated_passages import remove_repeats
from custseg.llm.storage import stored

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model does not reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    # Scores depend on the text alone, so rows that share an id are judged each by its own text.
    rejected = score_quality(docs, labels).where("predicted = 0").select("text_key").distinct()
    keyed = docs.withColumn("text_key", F.xxhash64("text"))
    return keyed.join(rejected.hint("merge"), "text_key", "left_anti").select(*COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each class of near duplicates: the one with the least id.

    Rows are told apart by id and text, so that rows without an id and different
    texts under one id are compared like all others. Of equal rows one stays.
    """
    keyed = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    classes = near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text")).toDF("row_key", "class_id").distinct()
    ids = keyed.select("row_key", "doc_id").distinct()
    least = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"]
    kept = classes.join(ids, "row_key").groupBy("class_id").agg(least.alias("row_key")).select("row_key")
    return keyed.join(kept.hint("merge"), "row_key", "left_semi").dropDuplicates(["row_key"]).select(*COLUMNS)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents without passages that occur more than once; others keep their text as it is."""
    text = F.when(F.col("n_removed") > 0, F.col("kept_words")).otherwise(F.col("text"))
    return remove_repeats(docs).withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source has its share of the words."""
    return mix_sources(docs).select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences: every piece of every document with its tokens and place."""
    return pack_pieces(stored(cut_documents(docs, tokenizer_file()), "pieces"))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
